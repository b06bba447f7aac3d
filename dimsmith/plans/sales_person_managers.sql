-- Each sales person with the key and name of the manager one level up.
WITH d_sp AS (
WITH s AS (
  SELECT trim(sales_person_id, ' ') AS sales_person_id, trim(sales_person_name, ' ') AS sales_person_name,
         trim(phone_number, ' ') AS phone_number, lower(trim(email, ' ')) AS email,
         trim(manager_id, ' ') AS manager_id
  FROM sales_persons)
SELECT CAST(row_number() OVER (ORDER BY sales_person_id NULLS FIRST, sales_person_name NULLS FIRST,
         phone_number NULLS FIRST, email NULLS FIRST, manager_id NULLS FIRST) AS BIGINT) AS sales_person_key,
       sales_person_id, sales_person_name, phone_number, email, manager_id
FROM s
)
SELECT d.sales_person_key, d.sales_person_id, d.sales_person_name, d.manager_id,
       m.sales_person_key AS manager_key, m.sales_person_name AS manager_name
FROM d_sp d LEFT JOIN d_sp m ON d.manager_id = m.sales_person_id
