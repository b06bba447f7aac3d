-- MD5 key of each staged event over event id, customer id and stage id.
WITH e AS (SELECT trim(event_id, ' ') AS event_id, trim(customer_id, ' ') AS customer_id,
                  trim(stage_id, ' ') AS stage_id FROM opportunity_events)
SELECT md5(coalesce(event_id, '') || '-' || coalesce(customer_id, '') || '-' || coalesce(stage_id, '')) AS event_key,
       event_id, customer_id, stage_id FROM e
