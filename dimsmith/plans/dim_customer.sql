-- Customer dimension: key by customer id, channel folded in as a dense rank (NULL lowest) and a name.
WITH c AS (
  SELECT trim(customer_id, ' ') AS customer_id, trim(customer_name, ' ') AS customer_name,
         trim(account_name, ' ') AS account_name, trim(phone_number, ' ') AS phone_number,
         lower(trim(email, ' ')) AS email, trim(representative_name, ' ') AS representative_name,
         trim(channel_id, ' ') AS channel_id, trim(manager_name, ' ') AS manager_name
  FROM customers),
ch AS (SELECT trim(channel_id, ' ') AS channel_id, trim(channel_name, ' ') AS channel_name FROM channels),
j AS (SELECT c.*, ch.channel_name FROM c LEFT JOIN ch ON c.channel_id = ch.channel_id),
r AS (
  SELECT j.*, CASE WHEN channel_id IS NULL THEN NULL
                   ELSE CAST(dense_rank() OVER (ORDER BY channel_id NULLS FIRST) AS BIGINT) END AS channel_key
  FROM j)
SELECT CAST(row_number() OVER (ORDER BY customer_id NULLS FIRST, customer_name NULLS FIRST,
         account_name NULLS FIRST, phone_number NULLS FIRST, email NULLS FIRST,
         representative_name NULLS FIRST, channel_id NULLS FIRST, manager_name NULLS FIRST,
         channel_name NULLS FIRST, channel_key NULLS FIRST) AS BIGINT) AS customer_key,
       customer_id, customer_name, account_name, phone_number, email, representative_name,
       channel_key, channel_name, manager_name
FROM r
