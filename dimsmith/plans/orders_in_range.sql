-- Orders placed during 2024 with at least 5000.
WITH o AS (
  SELECT * FROM order_sheets
  QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY updated_at DESC) = 1)
SELECT order_id, customer_id, order_date, total_amount FROM o WHERE CAST(order_date AS DATE) BETWEEN DATE '2024-01-01' AND DATE '2024-12-31' AND total_amount >= 5000
