-- Per prefecture code: the most frequent trimmed name and the number of name variants.
WITH n AS (SELECT prefecture_code, trim(prefecture_name, ' ') AS name, count(*) AS c
           FROM order_sheets WHERE prefecture_code IS NOT NULL GROUP BY 1, 2)
SELECT prefecture_code,
       arg_min(name, (CASE WHEN name IS NULL THEN 0 ELSE -c END, name)) AS prefecture_name,
       CAST(count(name) AS BIGINT) AS name_variants
FROM n GROUP BY prefecture_code
