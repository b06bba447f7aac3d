-- Total of order amounts per yyyy-MM month.
WITH o AS (
  SELECT * FROM order_sheets
  QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY updated_at DESC) = 1)
SELECT strftime(order_date, '%Y-%m') AS order_month, CAST(sum(total_amount) AS DECIMAL(25,2)) AS total_sales FROM o GROUP BY 1
