-- Staged branches: id, name and region id trimmed of spaces.
SELECT trim(branch_id, ' ') AS branch_id, trim(branch_name, ' ') AS branch_name,
       trim(region_id, ' ') AS region_id
FROM branches
