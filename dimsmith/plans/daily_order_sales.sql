-- Orders and their total per calendar day.
WITH o AS (
  SELECT * FROM order_sheets
  QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY updated_at DESC) = 1)
SELECT CAST(order_date AS DATE) AS order_day, CAST(count(*) AS BIGINT) AS order_count, CAST(sum(total_amount) AS DECIMAL(25,2)) AS total_sales FROM o GROUP BY 1
