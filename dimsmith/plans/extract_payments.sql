-- Payments with minted ids in order id then position order.
WITH o AS (
  SELECT * FROM order_sheets
  QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY updated_at DESC) = 1),
payments_arr AS (
  SELECT order_id,
         CASE WHEN trim(payment_methods, ' ') <> '' THEN regexp_split_to_array(payment_methods, ',\s*') END AS a_payment_method,
         CASE WHEN trim(payment_statuses, ' ') <> '' THEN regexp_split_to_array(payment_statuses, ',\s*') END AS a_payment_status,
         CASE WHEN trim(payment_amounts, ' ') <> '' THEN regexp_split_to_array(payment_amounts, ',\s*') END AS a_amount,
         CASE WHEN trim(payment_dates, ' ') <> '' THEN regexp_split_to_array(payment_dates, ',\s*') END AS a_payment_date,
         CASE WHEN trim(transaction_ids, ' ') <> '' THEN regexp_split_to_array(transaction_ids, ',\s*') END AS a_transaction_id
  FROM o),
payments_n AS (SELECT *, greatest(coalesce(len(a_payment_method), 0), coalesce(len(a_payment_status), 0), coalesce(len(a_amount), 0), coalesce(len(a_payment_date), 0), coalesce(len(a_transaction_id), 0)) AS n FROM payments_arr),
payments_i AS (SELECT *, unnest(generate_series(1, n)) AS i FROM payments_n WHERE n > 0),
payments AS (
  SELECT order_id, CAST(i AS INTEGER) AS position,
       nullif(a_payment_method[i], 'NULL') AS payment_method,
       nullif(a_payment_status[i], 'NULL') AS payment_status,
       TRY_CAST(nullif(a_amount[i], 'NULL') AS DECIMAL(15,2)) AS amount,
       TRY_CAST(nullif(a_payment_date[i], 'NULL') AS DATE) AS payment_date,
       nullif(a_transaction_id[i], 'NULL') AS transaction_id
  FROM payments_i)
SELECT printf('PAY%09d', row_number() OVER (ORDER BY order_id, position)) AS payment_id, order_id, position,
       payment_method, payment_status, amount, payment_date, transaction_id FROM payments
