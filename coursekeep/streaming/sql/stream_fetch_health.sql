-- Each vendor's distinct attempts, errors and bytes in five-minute windows.
SELECT vendor, time_bucket(INTERVAL 5 MINUTE, fetched_at) AS window_start,
    count(*) AS attempts,
    count(*) FILTER (http_status IS NULL OR http_status NOT BETWEEN 200 AND 299) AS errors,
    count(*) FILTER (http_status = 429) AS throttled,
    count(*) FILTER (http_status IS NULL) AS no_reply,
    coalesce(sum(octet_length(raw_payload)), 0)::BIGINT AS payload_bytes
FROM (SELECT DISTINCT * FROM responses)
GROUP BY vendor, window_start
