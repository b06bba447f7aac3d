-- Quarterly leads, contracts and contract amount of the accepted events, with subtotals.
WITH ev AS (
  SELECT *, CASE WHEN regexp_full_match(rest, '[+-]?[0-9]+') THEN TRY_CAST(rest AS BIGINT) END AS product_id
  FROM (SELECT trim(event_id, ' ') AS event_id, trim(sales_person_id, ' ') AS sales_person_id, trim(customer_id, ' ') AS customer_id,
               trim(branch_id, ' ') AS branch_id, trim(stage_id, ' ') AS stage_id, event_timestamp,
               coalesce(expected_amount, 0)::DECIMAL(15,2) AS expected_amount, coalesce(contract_amount, 0)::DECIMAL(15,2) AS contract_amount,
               CASE WHEN starts_with(trim(product_id, ' '), 'PROD') THEN substr(trim(product_id, ' '), 5)
                    ELSE trim(product_id, ' ') END AS rest
        FROM opportunity_events) x),
usable AS (
  SELECT DISTINCT event_id, sales_person_id, customer_id, product_id, branch_id, stage_id, event_timestamp, expected_amount, contract_amount
  FROM ev
  WHERE event_id IS NOT NULL AND year(event_timestamp) BETWEEN 2020 AND 2030
    AND sales_person_id IN (SELECT trim(s.sales_person_id, ' ') FROM sales_persons s WHERE s.sales_person_id IS NOT NULL)
    AND customer_id IN (SELECT trim(c.customer_id, ' ') FROM customers c WHERE c.customer_id IS NOT NULL)
    AND branch_id IN (SELECT trim(b.branch_id, ' ') FROM branches b WHERE b.branch_id IS NOT NULL)
    AND stage_id IN (SELECT trim(s.stage_id, ' ') FROM stages s WHERE s.stage_id IS NOT NULL AND s.stage_name IS NOT NULL AND s.stage_order IS NOT NULL)
    AND product_id IN (SELECT p.product_id FROM products p)),
accepted AS (SELECT * FROM usable WHERE event_id IN (SELECT event_id FROM usable GROUP BY event_id HAVING count(*) = 1)),
placed AS (
  SELECT a.*, strftime(event_timestamp, '%Y') || '-Q' || quarter(event_timestamp) AS quarter, r.region_id
  FROM accepted a LEFT JOIN (SELECT trim(branch_id, ' ') AS branch, min(trim(region_id, ' ')) AS region_id FROM branches GROUP BY 1) r
    ON r.branch = a.branch_id),
levels AS (
  SELECT quarter, 'total' AS level, NULL AS region_id, NULL AS branch_id, NULL AS sales_person_id, stage_id, contract_amount FROM placed
  UNION ALL SELECT quarter, 'region', region_id, NULL, NULL, stage_id, contract_amount FROM placed
  UNION ALL SELECT quarter, 'branch', region_id, branch_id, NULL, stage_id, contract_amount FROM placed
  UNION ALL SELECT quarter, 'person', region_id, branch_id, sales_person_id, stage_id, contract_amount FROM placed)
SELECT quarter, level, region_id, branch_id, sales_person_id, count(*) FILTER (WHERE stage_id = 'STG001') AS leads,
       count(*) FILTER (WHERE contract_amount > 0) AS contracts, CAST(sum(contract_amount) AS DECIMAL(25,2)) AS contract_amount
FROM levels GROUP BY 1, 2, 3, 4, 5
