-- The status that each running run has earned by its courses or domains.
WITH running AS (
    SELECT run_id, kind, catalog_completed FROM runs JOIN feeds USING (vendor)
    WHERE status = 'running'
), units AS (
    SELECT *, status IN ('failed', 'retryable_failed', 'terminal_failed') AS failed
    FROM (
        SELECT run_id, true AS of_lms, NULL AS data_domain, status FROM run_courses
        UNION ALL SELECT run_id, false, data_domain, status FROM run_domains
    )
), counted AS (
    SELECT r.run_id, r.kind, r.catalog_completed, count(u.status) AS units,
        count(*) FILTER (u.status = 'pending') AS units_pending,
        count(*) FILTER (u.failed) AS units_failed,
        count(*) FILTER (u.status = 'terminal_failed') AS units_terminal,
        count(*) FILTER (u.failed AND u.data_domain IN ('course_catalog', 'learning_history'))
            AS branches_failed
    FROM running r LEFT JOIN units u ON u.run_id = r.run_id AND u.of_lms = (r.kind = 'lms')
    GROUP BY r.run_id, r.kind, r.catalog_completed
)
SELECT run_id, kind, units_pending, units_failed, CASE
    WHEN kind = 'lms' AND NOT catalog_completed THEN CASE
        WHEN run_id IN (SELECT run_id FROM checkpoints
                        WHERE data_domain = 'course_catalog' AND status <> 'completed')
        THEN 'failed' ELSE 'running' END
    WHEN units_pending > 0 OR kind <> 'lms' AND units = 0 THEN 'running'
    WHEN units_failed = 0 THEN 'succeeded'
    WHEN kind = 'classroom'
        OR kind = 'business' AND units_failed = units
        OR kind IN ('mooc', 'video') AND branches_failed = 2
        OR kind IN ('skills', 'codelab') AND units_failed = units AND units_terminal = 0
        THEN 'failed'
    ELSE 'partial_failure' END AS new_status
FROM counted
