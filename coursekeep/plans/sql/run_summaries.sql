-- Every run with the records of its completed pages by domain and its course counts.
WITH totals AS (
    SELECT run_id, data_domain, sum(records_count)::BIGINT AS records_count
    FROM checkpoints WHERE status = 'completed' GROUP BY ALL
)
SELECT r.run_id, r.vendor, r.status,
    coalesce((
        SELECT list({'data_domain': data_domain, 'records_count': records_count}
                    ORDER BY data_domain)
        FROM totals t WHERE t.run_id = r.run_id), []) AS records_by_domain,
    coalesce((SELECT records_count FROM totals t
        WHERE t.run_id = r.run_id AND data_domain = 'course_catalog'), 0) AS catalog_records,
    coalesce((SELECT records_count FROM totals t
        WHERE t.run_id = r.run_id AND data_domain = 'learning_history'), 0) AS enrollment_records,
    (SELECT count(*) FROM run_courses c
     WHERE c.run_id = r.run_id AND c.status = 'completed') AS courses_succeeded,
    (SELECT count(*) FROM run_courses c WHERE c.run_id = r.run_id
     AND c.status IN ('failed', 'retryable_failed', 'terminal_failed')) AS courses_failed
FROM runs r
