-- Order rows dated from 90 days before 2025-07-01 on, and undated rows.
SELECT order_id, customer_id, order_date, status, total_amount, updated_at FROM order_sheets
WHERE order_date >= TIMESTAMP '2025-04-02 00:00:00' OR order_date IS NULL
