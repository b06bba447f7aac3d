-- Month-end stock per part and supplier (either may be NULL) from line quantities, returns negative.
WITH m AS (
  SELECT l_partkey AS product_id, l_suppkey AS warehouse_id, date_trunc('month', l_shipdate) AS month,
         sum(CASE WHEN l_returnflag = 'R' THEN -l_quantity ELSE l_quantity END) AS qty
  FROM lineitem WHERE l_shipdate IS NOT NULL GROUP BY 1, 2, 3),
last AS (SELECT max(month) AS last FROM m),
f AS (SELECT product_id, warehouse_id, min(month) AS first FROM m GROUP BY 1, 2),
spine AS (SELECT f.product_id, f.warehouse_id, unnest(generate_series(f.first, last.last, INTERVAL 1 MONTH)) AS month
          FROM f, last),
j AS (SELECT s.*, coalesce(m.qty, 0) AS qty FROM spine s LEFT JOIN m ON s.product_id IS NOT DISTINCT FROM m.product_id AND s.warehouse_id IS NOT DISTINCT FROM m.warehouse_id AND s.month = m.month)
SELECT strftime(month, '%Y-%m') AS snapshot_month,
       CAST(strftime(last_day(month), '%Y%m%d') AS BIGINT) AS snapshot_date_key, product_id, warehouse_id,
       CAST(sum(qty) OVER (PARTITION BY product_id, warehouse_id ORDER BY month) AS DOUBLE) AS quantity_on_hand
FROM j
