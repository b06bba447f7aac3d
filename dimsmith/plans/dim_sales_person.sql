-- Sales person dimension: gap-free key by id (NULL first), ties by the other columns.
WITH s AS (
  SELECT trim(sales_person_id, ' ') AS sales_person_id, trim(sales_person_name, ' ') AS sales_person_name,
         trim(phone_number, ' ') AS phone_number, lower(trim(email, ' ')) AS email,
         trim(manager_id, ' ') AS manager_id
  FROM sales_persons)
SELECT CAST(row_number() OVER (ORDER BY sales_person_id NULLS FIRST, sales_person_name NULLS FIRST,
         phone_number NULLS FIRST, email NULLS FIRST, manager_id NULLS FIRST) AS BIGINT) AS sales_person_key,
       sales_person_id, sales_person_name, phone_number, email, manager_id
FROM s
