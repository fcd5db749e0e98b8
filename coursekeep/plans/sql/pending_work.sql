-- Each run's domains and courses that are worth another try.
SELECT r.run_id, r.vendor,
    coalesce((
        SELECT list(data_domain ORDER BY data_domain) FROM run_domains d
        WHERE d.run_id = r.run_id AND d.status IN ('pending', 'failed', 'retryable_failed')
    ), []) AS domains_to_process,
    coalesce((
        SELECT list(course_id ORDER BY course_id) FROM run_courses c
        WHERE c.run_id = r.run_id AND c.status IN ('pending', 'failed', 'retryable_failed')
    ), []) AS courses_to_process,
    EXISTS (FROM run_domains d WHERE d.run_id = r.run_id AND d.status = 'terminal_failed')
        AS has_terminal_domain,
    EXISTS (FROM run_courses c WHERE c.run_id = r.run_id AND c.status = 'terminal_failed')
        AS has_terminal_course
FROM runs r
