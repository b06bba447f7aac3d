-- Product dimension: key by product id; category and service keys are the source ids.
WITH p AS (
  SELECT CAST(product_id AS BIGINT) AS product_id, trim(product_name, ' ') AS product_name,
         CAST(category_id AS BIGINT) AS category_id, CAST(service_id AS BIGINT) AS service_id
  FROM products),
c AS (SELECT CAST(category_id AS BIGINT) AS category_id, trim(category_name, ' ') AS category_name FROM categories),
s AS (SELECT CAST(service_id AS BIGINT) AS service_id, trim(service_name, ' ') AS service_name FROM services),
j AS (SELECT p.*, c.category_name, s.service_name FROM p
      LEFT JOIN c ON p.category_id = c.category_id LEFT JOIN s ON p.service_id = s.service_id)
SELECT CAST(row_number() OVER (ORDER BY product_id NULLS FIRST, product_name NULLS FIRST,
         category_id NULLS FIRST, service_id NULLS FIRST, category_name NULLS FIRST,
         service_name NULLS FIRST) AS BIGINT) AS product_key,
       product_id, product_name, category_id AS category_key, category_name,
       service_id AS service_key, service_name
FROM j
