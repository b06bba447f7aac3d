-- Orders from 2025 on whose status is delivered.
WITH o AS (
  SELECT * FROM order_sheets
  QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY updated_at DESC) = 1)
SELECT order_id, customer_id, order_date, status, total_amount FROM o WHERE order_date >= TIMESTAMP '2025-01-01 00:00:00' AND status = 'delivered'
