-- Quarterly results of the accepted events per manager's team, through all levels.
WITH RECURSIVE ev AS (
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
person AS (SELECT DISTINCT trim(sales_person_id, ' ') AS person_id, trim(manager_id, ' ') AS manager_id FROM sales_persons),
line AS (SELECT * FROM person WHERE person_id IS NOT NULL AND manager_id IS NOT NULL),
team AS (
  SELECT DISTINCT manager_id, manager_id AS person_id FROM line WHERE manager_id IN (SELECT person_id FROM person WHERE person_id IS NOT NULL)
  UNION SELECT t.manager_id, l.person_id FROM team t JOIN line l ON l.manager_id = t.person_id)
SELECT t.manager_id, strftime(a.event_timestamp, '%Y') || '-Q' || quarter(a.event_timestamp) AS quarter,
       any_value(s.team_size) AS team_size, count(*) FILTER (WHERE a.contract_amount > 0) AS contracts,
       CAST(sum(a.contract_amount) AS DECIMAL(25,2)) AS contract_amount
FROM accepted a JOIN team t ON t.person_id = a.sales_person_id
JOIN (SELECT manager_id, count(*) AS team_size FROM team GROUP BY 1) s ON s.manager_id = t.manager_id
GROUP BY 1, 2
