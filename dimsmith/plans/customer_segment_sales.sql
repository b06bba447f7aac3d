-- Customers banded by total spend; customers, orders and sales per band.
WITH o AS (
  SELECT * FROM order_sheets
  QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY updated_at DESC) = 1)
SELECT segment, CAST(count(*) AS BIGINT) AS customer_count, CAST(sum(n) AS BIGINT) AS order_count, CAST(sum(t) AS DECIMAL(25,2)) AS total_sales
FROM (SELECT customer_id, count(*) AS n, sum(total_amount) AS t,
             CASE WHEN sum(total_amount) >= 10000 THEN 'premium' WHEN sum(total_amount) >= 1000 THEN 'regular' ELSE 'light' END AS segment
      FROM o WHERE customer_id IS NOT NULL GROUP BY customer_id) c GROUP BY segment
