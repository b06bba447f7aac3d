-- Orders not placed by test accounts (NULL customers drop too).
WITH o AS (
  SELECT * FROM order_sheets
  QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY updated_at DESC) = 1)
SELECT order_id, customer_id, order_date, total_amount FROM o WHERE NOT starts_with(customer_id, 'TEST')
