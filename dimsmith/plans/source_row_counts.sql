-- Rows in each source table.
SELECT 'regions' AS table_name, CAST(count(*) AS BIGINT) AS row_count FROM regions
UNION ALL
SELECT 'branches' AS table_name, CAST(count(*) AS BIGINT) AS row_count FROM branches
UNION ALL
SELECT 'channels' AS table_name, CAST(count(*) AS BIGINT) AS row_count FROM channels
UNION ALL
SELECT 'stages' AS table_name, CAST(count(*) AS BIGINT) AS row_count FROM stages
UNION ALL
SELECT 'categories' AS table_name, CAST(count(*) AS BIGINT) AS row_count FROM categories
UNION ALL
SELECT 'services' AS table_name, CAST(count(*) AS BIGINT) AS row_count FROM services
UNION ALL
SELECT 'sales_persons' AS table_name, CAST(count(*) AS BIGINT) AS row_count FROM sales_persons
UNION ALL
SELECT 'customers' AS table_name, CAST(count(*) AS BIGINT) AS row_count FROM customers
UNION ALL
SELECT 'products' AS table_name, CAST(count(*) AS BIGINT) AS row_count FROM products
UNION ALL
SELECT 'opportunity_events' AS table_name, CAST(count(*) AS BIGINT) AS row_count FROM opportunity_events
UNION ALL
SELECT 'customer_profiles' AS table_name, CAST(count(*) AS BIGINT) AS row_count FROM customer_profiles
UNION ALL
SELECT 'order_sheets' AS table_name, CAST(count(*) AS BIGINT) AS row_count FROM order_sheets
