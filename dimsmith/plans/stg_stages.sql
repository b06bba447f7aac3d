-- Staged stages: id and name trimmed of spaces, order as an integer.
SELECT trim(stage_id, ' ') AS stage_id, trim(stage_name, ' ') AS stage_name,
       CAST(stage_order AS INTEGER) AS stage_order
FROM stages
