-- Each order banded by amount.
WITH o AS (
  SELECT * FROM order_sheets
  QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY updated_at DESC) = 1)
SELECT order_id, total_amount, CASE WHEN total_amount >= 10000 THEN 'premium' WHEN total_amount >= 1000 THEN 'regular' ELSE 'light' END AS segment FROM o
