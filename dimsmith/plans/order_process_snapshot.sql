-- One row per order with milestone date keys and days to each.

SELECT order_id,
       CAST(strftime(min(order_date), '%Y%m%d') AS BIGINT) AS order_date_key,
       CAST(strftime(min(updated_at) FILTER (WHERE status = 'confirmed'), '%Y%m%d') AS BIGINT) AS confirmed_date_key,
       CAST(strftime(min(updated_at) FILTER (WHERE status = 'shipped'), '%Y%m%d') AS BIGINT) AS shipped_date_key,
       CAST(strftime(min(updated_at) FILTER (WHERE status = 'delivered'), '%Y%m%d') AS BIGINT) AS delivered_date_key,
       CAST(date_diff('day', CAST(min(order_date) AS DATE), CAST(min(updated_at) FILTER (WHERE status = 'confirmed') AS DATE)) AS INTEGER) AS days_to_confirm,
       CAST(date_diff('day', CAST(min(order_date) AS DATE), CAST(min(updated_at) FILTER (WHERE status = 'shipped') AS DATE)) AS INTEGER) AS days_to_ship,
       CAST(date_diff('day', CAST(min(order_date) AS DATE), CAST(min(updated_at) FILTER (WHERE status = 'delivered') AS DATE)) AS INTEGER) AS days_to_deliver,
       arg_max(status, updated_at) AS status
FROM order_sheets GROUP BY order_id
