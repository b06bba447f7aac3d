-- Daily event counts against the mean of the 30 days before.
WITH d AS (SELECT CAST(unnest(generate_series(DATE '2022-01-01', DATE '2025-06-30', INTERVAL 1 DAY)) AS DATE) AS day),
c AS (SELECT CAST(event_timestamp AS DATE) AS day, count(*) AS n FROM opportunity_events WHERE event_timestamp IS NOT NULL GROUP BY 1),
j AS (SELECT d.day, CAST(coalesce(c.n, 0) AS BIGINT) AS row_count FROM d LEFT JOIN c USING (day)),
t AS (SELECT day, row_count,
             avg(row_count) OVER (ORDER BY day ROWS BETWEEN 30 PRECEDING AND 1 PRECEDING) AS trailing_mean,
             count(row_count) OVER (ORDER BY day ROWS BETWEEN 30 PRECEDING AND 1 PRECEDING) AS k FROM j)
SELECT day, row_count, trailing_mean, abs(row_count - trailing_mean) > 0.3 * trailing_mean AS is_anomaly
FROM t WHERE k = 30
