-- Undecided deals at every month end: each deal is judged anew for each month.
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
ends AS (
  SELECT unnest(generate_series((SELECT date_trunc('month', min(started_at)) FROM spans)::TIMESTAMP,
                                (SELECT date_trunc('month', max(event_timestamp)) FROM opportunity_events)::TIMESTAMP,
                                INTERVAL 1 MONTH)) AS month),
seen AS (
  SELECT e.month, s.person, s.customer, s.product_no, s.branch_id, s.started_at, k.stage_id, k.event_timestamp, k.expected_amount
  FROM ends e JOIN spans s ON s.started_at < e.month + INTERVAL 1 MONTH
  JOIN known k ON k.person = s.person AND k.customer = s.customer AND k.product_no = s.product_no AND k.branch_id = s.branch_id
   AND k.event_timestamp >= s.started_at AND (s.next_at IS NULL OR k.event_timestamp < s.next_at)
   AND k.event_timestamp < e.month + INTERVAL 1 MONTH),
standing AS (
  SELECT month, branch_id, max(stage_id) FILTER (WHERE stage_id IN ('STG001', 'STG002', 'STG003', 'STG004')) AS stage_id,
         coalesce(max({'t': event_timestamp, 'a': expected_amount}) FILTER (WHERE expected_amount IS NOT NULL)['a'], 0) AS amount
  FROM seen GROUP BY month, person, customer, product_no, branch_id, started_at
  HAVING count(*) FILTER (WHERE stage_id IN ('STG005', 'STG006')) = 0)
SELECT CAST(strftime(last_day(month), '%Y%m%d') AS BIGINT) AS snapshot_date_key, branch_id, stage_id,
       count(*) AS open_deals, CAST(sum(amount) AS DECIMAL(25,2)) AS expected_amount
FROM standing GROUP BY 1, 2, 3
