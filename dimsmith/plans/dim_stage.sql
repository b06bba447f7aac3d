-- Stage dimension: key by stage order, then stage id (NULL first).
WITH s AS (SELECT trim(stage_id, ' ') AS stage_id, trim(stage_name, ' ') AS stage_name,
                  CAST(stage_order AS INTEGER) AS stage_order FROM stages)
SELECT CAST(row_number() OVER (ORDER BY stage_order NULLS FIRST, stage_id NULLS FIRST,
         stage_name NULLS FIRST) AS BIGINT) AS stage_key, stage_id, stage_name, stage_order
FROM s
