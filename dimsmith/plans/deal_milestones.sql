-- One row per deal: first date of each stage, days from the lead, outcome and contract amount.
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
rows_of AS (
  SELECT DISTINCT s.person, s.customer, s.product_no, s.branch_id, s.started_at, trim(k.event_id, ' ') AS event_id,
         k.event_timestamp, k.stage_id, k.contract_amount
  FROM spans s JOIN known k USING (person, customer, product_no, branch_id)
  WHERE k.event_timestamp >= s.started_at AND (s.next_at IS NULL OR k.event_timestamp < s.next_at)),
g AS (
  SELECT person, customer, product_no, branch_id, started_at,
         min(event_timestamp) FILTER (WHERE stage_id = 'STG001') AS lead, min(event_timestamp) FILTER (WHERE stage_id = 'STG002') AS quote,
         min(event_timestamp) FILTER (WHERE stage_id = 'STG003') AS proposal, min(event_timestamp) FILTER (WHERE stage_id = 'STG004') AS negotiation,
         min(event_timestamp) FILTER (WHERE stage_id = 'STG005') AS contract, min(event_timestamp) FILTER (WHERE stage_id = 'STG006') AS lost,
         sum(contract_amount) FILTER (WHERE stage_id = 'STG005') AS amount
  FROM rows_of GROUP BY ALL)
SELECT person AS sales_person_id, customer AS customer_id, product_no AS product_id, branch_id, started_at,
       CAST(strftime(lead, '%Y%m%d') AS BIGINT) AS lead_date_key, CAST(strftime(quote, '%Y%m%d') AS BIGINT) AS quote_date_key,
       CAST(strftime(proposal, '%Y%m%d') AS BIGINT) AS proposal_date_key, CAST(strftime(negotiation, '%Y%m%d') AS BIGINT) AS negotiation_date_key,
       CAST(strftime(contract, '%Y%m%d') AS BIGINT) AS contract_date_key, CAST(strftime(lost, '%Y%m%d') AS BIGINT) AS lost_date_key,
       CAST(date_diff('day', lead::DATE, quote::DATE) AS INTEGER) AS days_to_quote,
       CAST(date_diff('day', lead::DATE, proposal::DATE) AS INTEGER) AS days_to_proposal,
       CAST(date_diff('day', lead::DATE, negotiation::DATE) AS INTEGER) AS days_to_negotiation,
       CAST(date_diff('day', lead::DATE, contract::DATE) AS INTEGER) AS days_to_contract,
       CAST(date_diff('day', lead::DATE, lost::DATE) AS INTEGER) AS days_to_lost,
       CASE WHEN contract IS NOT NULL THEN 'won' WHEN lost IS NOT NULL THEN 'lost' ELSE 'open' END AS outcome,
       CAST(coalesce(amount, 0) AS DECIMAL(25,2)) AS contract_amount
FROM g
