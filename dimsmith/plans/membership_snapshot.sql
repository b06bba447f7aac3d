-- Shop members at the end of every day: the change feed is replayed anew for each day.
WITH days AS (
  SELECT unnest(generate_series(min(updated_at)::DATE, max(updated_at)::DATE, INTERVAL 1 DAY))::DATE AS day FROM customer_profiles),
ranked AS (SELECT *, CASE change_type WHEN 'I' THEN 1 WHEN 'U' THEN 2 WHEN 'D' THEN 3 ELSE 0 END AS r FROM customer_profiles),
spans AS (
  SELECT customer_id, change_type, updated_at::DATE AS day,
         lead(updated_at) OVER (PARTITION BY customer_id ORDER BY updated_at, r) ::DATE AS next_day FROM ranked),
held AS (SELECT d.day, s.customer_id FROM days d JOIN spans s ON s.day <= d.day AND (s.next_day IS NULL OR s.next_day > d.day) WHERE change_type != 'D'),
moves AS (
  SELECT coalesce(a.day, b.day + 1) AS day, count(*) FILTER (WHERE b.day IS NULL) AS joined, count(*) FILTER (WHERE a.day IS NULL) AS departed
  FROM held a FULL JOIN held b ON a.customer_id = b.customer_id AND a.day = b.day + 1 GROUP BY 1)
SELECT CAST(strftime(d.day, '%Y%m%d') AS BIGINT) AS snapshot_date_key, (SELECT count(*) FROM held h WHERE h.day = d.day) AS members,
       coalesce(m.joined, 0) AS joined, coalesce(m.departed, 0) AS departed
FROM days d LEFT JOIN moves m USING (day)
