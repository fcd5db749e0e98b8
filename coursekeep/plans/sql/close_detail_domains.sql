-- The status that each pending course_detail domain has earned.
WITH counted AS (
    SELECT d.run_id, catalog.status AS catalog_status, count(c.course_id) AS courses,
        count(*) FILTER (c.status = 'pending') AS courses_pending,
        count(*) FILTER (c.status IN ('failed', 'retryable_failed', 'terminal_failed'))
            AS courses_failed,
        count(*) FILTER (c.status = 'terminal_failed') AS courses_terminal
    FROM run_domains d
    LEFT JOIN run_domains catalog
        ON catalog.run_id = d.run_id AND catalog.data_domain = 'course_catalog'
    LEFT JOIN run_courses c ON c.run_id = d.run_id
    WHERE d.data_domain = 'course_detail' AND d.status = 'pending'
    GROUP BY d.run_id, catalog.status
)
SELECT run_id, courses, courses_pending, courses_failed, CASE
    WHEN catalog_status IN ('failed', 'retryable_failed', 'terminal_failed') THEN 'terminal_failed'
    WHEN catalog_status IS DISTINCT FROM 'completed' OR courses_pending > 0 THEN 'pending'
    WHEN courses_terminal > 0 THEN 'terminal_failed'
    WHEN courses_failed > 0 THEN 'retryable_failed'
    ELSE 'completed' END AS new_status
FROM counted
