-- Each succeeded run's records per domain against the median of the seven runs before.
WITH volumes AS (
    SELECT r.run_id, c.data_domain, r.vendor, r.started_at,
        sum(c.records_count)::BIGINT AS records_count
    FROM runs r JOIN checkpoints c ON c.run_id = r.run_id
    WHERE r.status = 'succeeded' AND c.status = 'completed'
    GROUP BY ALL
), compared AS (
    SELECT run_id, data_domain, vendor, records_count,
        CASE WHEN count(*) OVER earlier >= 3
             THEN median(records_count::DOUBLE) OVER earlier END AS baseline
    FROM volumes
    WINDOW earlier AS (PARTITION BY vendor, data_domain ORDER BY started_at, run_id
                       ROWS BETWEEN 7 PRECEDING AND 1 PRECEDING)
)
SELECT *, CASE
    WHEN baseline IS NULL THEN 'unknown'
    WHEN 2 * records_count < baseline THEN 'drop'
    WHEN records_count > 2 * baseline THEN 'spike'
    ELSE 'normal' END AS verdict
FROM compared
