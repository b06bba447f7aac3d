-- For every product the ten others found in most of its orders.
WITH o AS (
  SELECT order_id, product_ids FROM order_sheets
  QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY updated_at DESC) = 1),
items AS (
  SELECT DISTINCT order_id, trim(p, ' ') AS product_id
  FROM (SELECT order_id, unnest(string_split(product_ids, ',')) AS p FROM o) x WHERE trim(p, ' ') NOT IN ('', 'NULL')),
pairs AS (
  SELECT a.product_id, b.product_id AS recommended_product_id, count(*) AS orders_together
  FROM items a JOIN items b ON a.order_id = b.order_id AND a.product_id != b.product_id GROUP BY 1, 2),
sold AS (SELECT product_id, count(*) AS orders FROM items GROUP BY 1)
SELECT p.product_id, recommended_product_id, orders_together, orders_together / orders AS confidence,
       CAST(row_number() OVER (PARTITION BY p.product_id ORDER BY orders_together DESC, recommended_product_id) AS INTEGER) AS rank
FROM pairs p JOIN sold s ON s.product_id = p.product_id
QUALIFY rank <= 10
