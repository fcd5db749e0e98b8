-- Each feed's latest run with its record and course counts.
WITH latest AS (
    SELECT * FROM runs
    QUALIFY row_number() OVER (PARTITION BY vendor ORDER BY started_at DESC, run_id DESC) = 1
), completed AS (
    SELECT * FROM checkpoints WHERE status = 'completed'
), summaries AS (
    SELECT r.vendor, r.run_id, r.status, r.started_at, r.finished_at, r.error_message,
        (SELECT coalesce(sum(records_count), 0)::BIGINT FROM completed c
         WHERE c.run_id = r.run_id AND c.data_domain = 'course_catalog') AS catalog_records,
        (SELECT coalesce(sum(records_count), 0)::BIGINT FROM completed c
         WHERE c.run_id = r.run_id AND c.data_domain = 'learning_history') AS enrollment_records,
        (SELECT coalesce(sum(records_count), 0)::BIGINT FROM completed c
         WHERE c.run_id = r.run_id) AS total_records,
        (SELECT count(*) FROM run_courses c
         WHERE c.run_id = r.run_id AND c.status = 'completed') AS courses_succeeded,
        (SELECT count(*) FROM run_courses c WHERE c.run_id = r.run_id
         AND c.status IN ('failed', 'retryable_failed', 'terminal_failed')) AS courses_failed
    FROM latest r
)
SELECT f.vendor, s.* EXCLUDE (vendor)
FROM feeds f LEFT JOIN summaries s ON s.vendor = f.vendor
