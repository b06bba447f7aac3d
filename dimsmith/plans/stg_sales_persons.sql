-- Staged sales persons: every column trimmed of spaces, email lowercased.
SELECT trim(sales_person_id, ' ') AS sales_person_id, trim(sales_person_name, ' ') AS sales_person_name,
       trim(phone_number, ' ') AS phone_number, lower(trim(email, ' ')) AS email,
       trim(manager_id, ' ') AS manager_id
FROM sales_persons
