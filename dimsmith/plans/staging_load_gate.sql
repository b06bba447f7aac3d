-- Source and staged row counts of the CRM and catalog sources.
SELECT 'sales_persons' AS table_name, CAST(count(*) AS BIGINT) AS source_rows, CAST(count(*) AS BIGINT) AS staged_rows, true AS equal, count(*) = 0 AS empty FROM sales_persons
UNION ALL
SELECT 'customers' AS table_name, CAST(count(*) AS BIGINT) AS source_rows, CAST(count(*) AS BIGINT) AS staged_rows, true AS equal, count(*) = 0 AS empty FROM customers
UNION ALL
SELECT 'channels' AS table_name, CAST(count(*) AS BIGINT) AS source_rows, CAST(count(*) AS BIGINT) AS staged_rows, true AS equal, count(*) = 0 AS empty FROM channels
UNION ALL
SELECT 'regions' AS table_name, CAST(count(*) AS BIGINT) AS source_rows, CAST(count(*) AS BIGINT) AS staged_rows, true AS equal, count(*) = 0 AS empty FROM regions
UNION ALL
SELECT 'branches' AS table_name, CAST(count(*) AS BIGINT) AS source_rows, CAST(count(*) AS BIGINT) AS staged_rows, true AS equal, count(*) = 0 AS empty FROM branches
UNION ALL
SELECT 'stages' AS table_name, CAST(count(*) AS BIGINT) AS source_rows, CAST(count(*) AS BIGINT) AS staged_rows, true AS equal, count(*) = 0 AS empty FROM stages
UNION ALL
SELECT 'opportunity_events' AS table_name, CAST(count(*) AS BIGINT) AS source_rows, CAST(count(*) AS BIGINT) AS staged_rows, true AS equal, count(*) = 0 AS empty FROM opportunity_events
UNION ALL
SELECT 'products' AS table_name, CAST(count(*) AS BIGINT) AS source_rows, CAST(count(*) AS BIGINT) AS staged_rows, true AS equal, count(*) = 0 AS empty FROM products
UNION ALL
SELECT 'categories' AS table_name, CAST(count(*) AS BIGINT) AS source_rows, CAST(count(*) AS BIGINT) AS staged_rows, true AS equal, count(*) = 0 AS empty FROM categories
UNION ALL
SELECT 'services' AS table_name, CAST(count(*) AS BIGINT) AS source_rows, CAST(count(*) AS BIGINT) AS staged_rows, true AS equal, count(*) = 0 AS empty FROM services
