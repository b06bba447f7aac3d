-- Staged customers: every column trimmed of spaces, email lowercased.
SELECT trim(customer_id, ' ') AS customer_id, trim(customer_name, ' ') AS customer_name,
       trim(account_name, ' ') AS account_name, trim(phone_number, ' ') AS phone_number,
       lower(trim(email, ' ')) AS email, trim(representative_name, ' ') AS representative_name,
       trim(channel_id, ' ') AS channel_id, trim(manager_name, ' ') AS manager_name
FROM customers
