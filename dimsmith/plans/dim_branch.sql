-- Branch dimension: key by branch id, region folded in as a dense rank (NULL lowest) and a name.
WITH b AS (
  SELECT trim(branch_id, ' ') AS branch_id, trim(branch_name, ' ') AS branch_name,
         trim(region_id, ' ') AS region_id FROM branches),
rg AS (SELECT trim(region_id, ' ') AS region_id, trim(region_name, ' ') AS region_name FROM regions),
j AS (SELECT b.*, rg.region_name FROM b LEFT JOIN rg ON b.region_id = rg.region_id),
r AS (
  SELECT j.*, CASE WHEN region_id IS NULL THEN NULL
                   ELSE CAST(dense_rank() OVER (ORDER BY region_id NULLS FIRST) AS BIGINT) END AS region_key
  FROM j)
SELECT CAST(row_number() OVER (ORDER BY branch_id NULLS FIRST, branch_name NULLS FIRST,
         region_id NULLS FIRST, region_name NULLS FIRST, region_key NULLS FIRST) AS BIGINT) AS branch_key,
       branch_id, branch_name, region_key, region_name
FROM r
