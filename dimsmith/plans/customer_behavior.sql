-- Customers of the replica with more than five latest-version orders.
WITH w AS (
  SELECT * FROM customer_profiles
  QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY updated_at DESC,
      CASE change_type WHEN 'D' THEN 3 WHEN 'U' THEN 2 WHEN 'I' THEN 1 ELSE 0 END DESC,
      city DESC NULLS LAST, email DESC NULLS LAST, full_name DESC NULLS LAST) = 1),
r AS (SELECT customer_id, full_name, email, city, created_at, updated_at FROM w WHERE change_type <> 'D'),
o AS (
  SELECT * FROM order_sheets
  QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY updated_at DESC) = 1)
SELECT r.customer_id, r.full_name, CAST(count(o.order_id) AS BIGINT) AS order_count,
       CAST(sum(o.total_amount) AS DECIMAL(25,2)) AS total_spent,
       CAST(sum(o.total_amount) AS DOUBLE) / count(o.order_id) AS avg_order_value
FROM r LEFT JOIN o ON r.customer_id = o.customer_id
GROUP BY r.customer_id, r.full_name HAVING count(o.order_id) > 5
