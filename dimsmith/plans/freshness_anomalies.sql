-- Per day: the longest gap between distinct update times, against the mean of the 7 days before.
WITH d AS (SELECT CAST(unnest(generate_series(DATE '2022-01-01', DATE '2025-06-30', INTERVAL 1 DAY)) AS DATE) AS day),
t AS (SELECT DISTINCT updated_at AS t FROM order_sheets WHERE updated_at IS NOT NULL),
s AS (SELECT CAST(t AS DATE) AS day, epoch(t) AS s FROM t),
g AS (SELECT day, s, s - lag(s) OVER (PARTITION BY day ORDER BY s) AS gap FROM s),
p AS (SELECT day, greatest(coalesce(max(gap), 0), min(s) - epoch(CAST(day AS TIMESTAMP)),
                           epoch(CAST(day AS TIMESTAMP)) + 86400 - max(s)) AS gap FROM g GROUP BY day),
j AS (SELECT d.day, CAST(coalesce(p.gap, 86400) AS BIGINT) AS longest_gap_seconds FROM d LEFT JOIN p USING (day)),
m AS (SELECT day, longest_gap_seconds,
             avg(longest_gap_seconds) OVER (ORDER BY day ROWS BETWEEN 7 PRECEDING AND 1 PRECEDING) AS trailing_mean FROM j)
SELECT day, longest_gap_seconds, trailing_mean, longest_gap_seconds > 2 * trailing_mean AS is_anomaly
FROM m WHERE day >= DATE '2022-01-08'
