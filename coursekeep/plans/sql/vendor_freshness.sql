-- Each configured vendor's last success and the failed runs since.
WITH numbered AS (
    SELECT *, row_number() OVER (PARTITION BY vendor ORDER BY started_at, run_id) AS place FROM runs
), successes AS (
    SELECT * FROM numbered WHERE status = 'succeeded'
    QUALIFY place = max(place) OVER (PARTITION BY vendor)
)
SELECT f.vendor,
    (SELECT count(*) FROM runs r WHERE r.vendor = f.vendor) AS run_count,
    s.run_id AS last_success_run_id,
    s.started_at AS last_success_at,
    (SELECT count(*) FROM numbered r WHERE r.vendor = f.vendor AND r.place > coalesce(s.place, 0)
     AND r.status IN ('failed', 'partial_failure')) AS failures_since,
    s.started_at IS NULL
        OR s.started_at + INTERVAL 24 HOUR < TIMESTAMP '2026-03-09 23:30:00' AS overdue
FROM feeds f LEFT JOIN successes s ON s.vendor = f.vendor
WHERE f.configured
