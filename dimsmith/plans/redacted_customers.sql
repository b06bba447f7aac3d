-- Customers of channel CH001 with hashed email and masked representative.
WITH c AS (
  SELECT trim(customer_id, ' ') AS customer_id, trim(customer_name, ' ') AS customer_name,
         trim(account_name, ' ') AS account_name, lower(trim(email, ' ')) AS email,
         trim(representative_name, ' ') AS representative_name, trim(channel_id, ' ') AS channel_id
  FROM customers)
SELECT customer_id, customer_name, account_name, sha256(email) AS email_sha256,
       CASE WHEN length(representative_name) > 0 THEN substr(representative_name, 1, 1) || '***' END AS representative_initial,
       channel_id
FROM c WHERE channel_id = 'CH001'
