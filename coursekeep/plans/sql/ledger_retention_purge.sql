-- The ended, unlocked runs past their retention, and the rows that go with each.
SELECT r.run_id, r.vendor, r.finished_at,
    (SELECT count(*) FROM checkpoints c WHERE c.run_id = r.run_id) AS checkpoints_deleted,
    (SELECT count(*) FROM run_courses c WHERE c.run_id = r.run_id) AS courses_deleted,
    (SELECT count(*) FROM run_domains d WHERE d.run_id = r.run_id) AS domains_deleted
FROM runs r LEFT JOIN feeds f ON f.vendor = r.vendor
WHERE r.status IN ('succeeded', 'partial_failure', 'failed')
    AND epoch_us(r.finished_at) + coalesce(f.retention_days, 30)::HUGEINT * 86400000000
        < epoch_us(TIMESTAMP '2026-03-09 23:30:00')
    AND NOT EXISTS (FROM vendor_locks l WHERE l.vendor = r.vendor AND l.run_id = r.run_id)
