-- Each run's sound and failed report files and the status that they give.
WITH downloads AS (
    SELECT vendor, run_id, error_kind,
        row_number() OVER (PARTITION BY vendor, run_id, requested_path
                           ORDER BY downloaded_at DESC, download_id DESC) = 1 AS is_final,
        CASE
            WHEN error_kind IS NULL AND modified_at IS NOT NULL AND remote_path = requested_path
                AND file_name = split(requested_path, '/')[-1]
                AND octet_length(raw_payload) = file_size AND file_size > 0 THEN 'sound'
            WHEN error_kind <> 'not_found' THEN 'retryable'
            ELSE 'terminal' END AS outcome
    FROM (SELECT DISTINCT * FROM report_downloads)
), counted AS (
    SELECT vendor, run_id,
        count(*) FILTER (is_final AND outcome = 'sound') AS files_sound,
        count(*) FILTER (is_final AND outcome = 'retryable') AS retryable_failures,
        count(*) FILTER (is_final AND outcome = 'terminal') AS terminal_failures,
        count(*) FILTER (error_kind IN ('timeout', 'connection_lost')) AS reconnects
    FROM downloads
    GROUP BY vendor, run_id
)
SELECT *, CASE
    WHEN retryable_failures > 0 THEN 'retryable_failed'
    WHEN terminal_failures > 0 THEN 'terminal_failed'
    ELSE 'completed' END AS history_status
FROM counted
