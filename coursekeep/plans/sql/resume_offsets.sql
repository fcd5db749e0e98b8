-- The offset at which each unfinished chain goes on.
WITH known AS (
    SELECT run_id, catalog_completed, kind, page_size FROM runs JOIN feeds USING (vendor)
), chains AS (
    SELECT run_id, 'course_catalog' AS data_domain, '' AS course_id, 0 AS start, page_size AS step
    FROM known WHERE kind = 'lms' AND NOT catalog_completed
    UNION ALL
    SELECT run_id, 'learning_history', course_id, 0, page_size
    FROM known JOIN run_courses USING (run_id)
    WHERE kind = 'lms' AND status IN ('pending', 'failed', 'retryable_failed')
    UNION ALL
    SELECT run_id, data_domain, '', 1, 1
    FROM known JOIN run_domains USING (run_id)
    WHERE kind = 'skills' AND status IN ('pending', 'failed', 'retryable_failed')
)
SELECT run_id, data_domain, course_id, count(page_offset) AS pages_done,
    coalesce(max(page_offset) + step, start) AS next_offset
FROM chains
LEFT JOIN (FROM checkpoints WHERE status = 'completed') USING (run_id, data_domain, course_id)
GROUP BY run_id, data_domain, course_id, start, step
