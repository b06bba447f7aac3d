-- Orders without the personal data of customers whose last change deleted them.
WITH last_change AS (
  SELECT customer_id, arg_max(change_type, {'t': updated_at, 'r': CASE change_type WHEN 'I' THEN 1 WHEN 'U' THEN 2 WHEN 'D' THEN 3 ELSE 0 END}) AS change_type
  FROM customer_profiles GROUP BY 1),
o AS (SELECT s.*, coalesce(c.change_type = 'D', false) AS gone FROM order_sheets s LEFT JOIN last_change c ON c.customer_id = s.customer_id)
SELECT order_id, updated_at, customer_id, CASE WHEN NOT gone THEN customer_name END AS customer_name,
       CASE WHEN NOT gone THEN customer_email END AS customer_email, CASE WHEN NOT gone THEN customer_phone END AS customer_phone,
       CASE WHEN NOT gone THEN postal_code END AS postal_code, prefecture_code, city,
       CASE WHEN NOT gone THEN street_address END AS street_address, total_amount
FROM o
