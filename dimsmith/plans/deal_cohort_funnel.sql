-- Deals by month of their lead: how many reached each stage, and after how many days.
WITH ev AS (
  SELECT *, CASE WHEN regexp_full_match(rest, '[+-]?[0-9]+') THEN TRY_CAST(rest AS BIGINT) END AS product_no
  FROM (SELECT event_id, event_timestamp, expected_amount, contract_amount, trim(sales_person_id, ' ') AS person,
               trim(customer_id, ' ') AS customer, trim(branch_id, ' ') AS branch_id, trim(stage_id, ' ') AS stage_id,
               CASE WHEN starts_with(trim(product_id, ' '), 'PROD') THEN substr(trim(product_id, ' '), 5)
                    ELSE trim(product_id, ' ') END AS rest
        FROM opportunity_events) x),
known AS (SELECT * FROM ev WHERE event_timestamp IS NOT NULL AND person IS NOT NULL AND customer IS NOT NULL
                             AND branch_id IS NOT NULL AND product_no IS NOT NULL),
starts AS (SELECT DISTINCT person, customer, product_no, branch_id, event_timestamp AS started_at FROM known WHERE stage_id = 'STG001'),
spans AS (SELECT *, lead(started_at) OVER (PARTITION BY person, customer, product_no, branch_id ORDER BY started_at) AS next_at FROM starts),
firsts AS (
  SELECT s.person, s.customer, s.product_no, s.branch_id, s.started_at, k.stage_id, min(k.event_timestamp) AS first_at
  FROM spans s JOIN known k USING (person, customer, product_no, branch_id)
  WHERE k.event_timestamp >= s.started_at AND (s.next_at IS NULL OR k.event_timestamp < s.next_at)
  GROUP BY ALL),
months AS (SELECT strftime(started_at, '%Y-%m') AS lead_month, count(*) AS deals FROM spans GROUP BY 1),
stage_list AS (SELECT unnest(['STG001', 'STG002', 'STG003', 'STG004', 'STG005', 'STG006']) AS stage_id),
reached AS (
  SELECT strftime(started_at, '%Y-%m') AS lead_month, stage_id, count(*) AS reached,
         avg(date_diff('second', started_at, first_at) / 86400.0) AS avg_days
  FROM firsts GROUP BY 1, 2)
SELECT m.lead_month, l.stage_id, m.deals, coalesce(r.reached, 0) AS reached,
       coalesce(r.reached, 0) / m.deals AS conversion_rate, r.avg_days
FROM months m CROSS JOIN stage_list l LEFT JOIN reached r ON r.lead_month = m.lead_month AND r.stage_id = l.stage_id
