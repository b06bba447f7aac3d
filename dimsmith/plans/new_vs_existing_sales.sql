-- Monthly sales of new and existing customers.
WITH o AS (
  SELECT * FROM order_sheets
  QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY updated_at DESC) = 1)
SELECT strftime(o.order_date, '%Y-%m') AS order_month,
       CASE WHEN date_trunc('month', o.order_date) = f.first_m THEN 'new' ELSE 'existing' END AS customer_type,
       CAST(count(DISTINCT o.customer_id) AS BIGINT) AS customer_count, CAST(count(*) AS BIGINT) AS order_count,
       CAST(sum(o.total_amount) AS DECIMAL(25,2)) AS total_sales
FROM o JOIN (SELECT customer_id, min(date_trunc('month', order_date)) AS first_m FROM o WHERE customer_id IS NOT NULL GROUP BY 1) f
  ON o.customer_id = f.customer_id
GROUP BY 1, 2
