-- Rows whose run is gone or whose vendor has no feed, by table and missing key.
SELECT table_name, 'unknown_run' AS problem, run_id AS missing_key, count(*) AS row_count
FROM (
    SELECT 'checkpoints' AS table_name, run_id FROM checkpoints
    UNION ALL SELECT 'run_courses', run_id FROM run_courses
    UNION ALL SELECT 'run_domains', run_id FROM run_domains
    UNION ALL SELECT 'vendor_locks', run_id FROM vendor_locks
)
WHERE run_id NOT IN (SELECT run_id FROM runs)
GROUP BY ALL
UNION ALL
SELECT table_name, 'unknown_vendor', vendor, count(*)
FROM (
    SELECT 'runs' AS table_name, vendor FROM runs
    UNION ALL SELECT 'checkpoints', vendor FROM checkpoints
    UNION ALL SELECT 'vendor_locks', vendor FROM vendor_locks
    UNION ALL SELECT 'responses', vendor FROM (SELECT DISTINCT * FROM responses)
)
WHERE vendor NOT IN (SELECT vendor FROM feeds)
GROUP BY ALL
