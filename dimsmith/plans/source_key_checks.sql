-- Sixteen checks on the staged CRM sources: unique keys, resolvable references, filled event columns.
WITH s_customers AS (SELECT trim(customer_id, ' ') AS customer_id, trim(channel_id, ' ') AS channel_id FROM customers),
s_sales_persons AS (SELECT trim(sales_person_id, ' ') AS sales_person_id, trim(manager_id, ' ') AS manager_id FROM sales_persons),
s_branches AS (SELECT trim(branch_id, ' ') AS branch_id, trim(region_id, ' ') AS region_id FROM branches),
s_channels AS (SELECT trim(channel_id, ' ') AS channel_id FROM channels),
s_regions AS (SELECT trim(region_id, ' ') AS region_id FROM regions),
s_stages AS (SELECT trim(stage_id, ' ') AS stage_id FROM stages),
s_products AS (SELECT CAST(product_id AS BIGINT) AS product_id FROM products),
s_opportunity_events AS (SELECT trim(event_id, ' ') AS event_id, trim(customer_id, ' ') AS customer_id, trim(sales_person_id, ' ') AS sales_person_id, trim(branch_id, ' ') AS branch_id, trim(stage_id, ' ') AS stage_id, event_timestamp FROM opportunity_events),
c AS (
SELECT 'unique_customers_customer_id' AS check_name, (SELECT count(*) FROM (SELECT customer_id FROM s_customers WHERE customer_id IS NOT NULL GROUP BY 1 HAVING count(*) > 1)) AS failures
UNION ALL
SELECT 'unique_sales_persons_sales_person_id' AS check_name, (SELECT count(*) FROM (SELECT sales_person_id FROM s_sales_persons WHERE sales_person_id IS NOT NULL GROUP BY 1 HAVING count(*) > 1)) AS failures
UNION ALL
SELECT 'unique_branches_branch_id' AS check_name, (SELECT count(*) FROM (SELECT branch_id FROM s_branches WHERE branch_id IS NOT NULL GROUP BY 1 HAVING count(*) > 1)) AS failures
UNION ALL
SELECT 'unique_channels_channel_id' AS check_name, (SELECT count(*) FROM (SELECT channel_id FROM s_channels WHERE channel_id IS NOT NULL GROUP BY 1 HAVING count(*) > 1)) AS failures
UNION ALL
SELECT 'unique_regions_region_id' AS check_name, (SELECT count(*) FROM (SELECT region_id FROM s_regions WHERE region_id IS NOT NULL GROUP BY 1 HAVING count(*) > 1)) AS failures
UNION ALL
SELECT 'unique_stages_stage_id' AS check_name, (SELECT count(*) FROM (SELECT stage_id FROM s_stages WHERE stage_id IS NOT NULL GROUP BY 1 HAVING count(*) > 1)) AS failures
UNION ALL
SELECT 'unique_products_product_id' AS check_name, (SELECT count(*) FROM (SELECT product_id FROM s_products WHERE product_id IS NOT NULL GROUP BY 1 HAVING count(*) > 1)) AS failures
UNION ALL
SELECT 'relationships_customers_channel_id' AS check_name, (SELECT count(*) FROM s_customers x WHERE x.channel_id IS NOT NULL AND x.channel_id NOT IN (SELECT channel_id FROM s_channels WHERE channel_id IS NOT NULL)) AS failures
UNION ALL
SELECT 'relationships_branches_region_id' AS check_name, (SELECT count(*) FROM s_branches x WHERE x.region_id IS NOT NULL AND x.region_id NOT IN (SELECT region_id FROM s_regions WHERE region_id IS NOT NULL)) AS failures
UNION ALL
SELECT 'relationships_sales_persons_manager_id' AS check_name, (SELECT count(*) FROM s_sales_persons x WHERE x.manager_id IS NOT NULL AND x.manager_id NOT IN (SELECT sales_person_id FROM s_sales_persons WHERE sales_person_id IS NOT NULL)) AS failures
UNION ALL
SELECT 'relationships_opportunity_events_customer_id' AS check_name, (SELECT count(*) FROM s_opportunity_events x WHERE x.customer_id IS NOT NULL AND x.customer_id NOT IN (SELECT customer_id FROM s_customers WHERE customer_id IS NOT NULL)) AS failures
UNION ALL
SELECT 'relationships_opportunity_events_sales_person_id' AS check_name, (SELECT count(*) FROM s_opportunity_events x WHERE x.sales_person_id IS NOT NULL AND x.sales_person_id NOT IN (SELECT sales_person_id FROM s_sales_persons WHERE sales_person_id IS NOT NULL)) AS failures
UNION ALL
SELECT 'relationships_opportunity_events_branch_id' AS check_name, (SELECT count(*) FROM s_opportunity_events x WHERE x.branch_id IS NOT NULL AND x.branch_id NOT IN (SELECT branch_id FROM s_branches WHERE branch_id IS NOT NULL)) AS failures
UNION ALL
SELECT 'relationships_opportunity_events_stage_id' AS check_name, (SELECT count(*) FROM s_opportunity_events x WHERE x.stage_id IS NOT NULL AND x.stage_id NOT IN (SELECT stage_id FROM s_stages WHERE stage_id IS NOT NULL)) AS failures
UNION ALL
SELECT 'not_null_opportunity_events_event_id' AS check_name, (SELECT count(*) FROM s_opportunity_events WHERE event_id IS NULL) AS failures
UNION ALL
SELECT 'not_null_opportunity_events_event_timestamp' AS check_name, (SELECT count(*) FROM s_opportunity_events WHERE event_timestamp IS NULL) AS failures
)
SELECT check_name, CAST(failures AS BIGINT) AS failures, failures = 0 AS passed FROM c
