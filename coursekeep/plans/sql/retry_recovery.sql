-- Retried and recovered requests per vendor and domain.
WITH requests AS (
    SELECT vendor, data_domain,
        list(coalesce(http_status BETWEEN 200 AND 299, false) ORDER BY fetched_at, response_id)
            AS good,
        epoch_us(max(fetched_at)) - epoch_us(min(fetched_at)) AS micros
    FROM (SELECT DISTINCT * FROM responses)
    GROUP BY vendor, run_id, data_domain, course_id, page_offset
)
SELECT vendor, data_domain, count(*) AS requests, sum(len(good))::BIGINT AS attempts,
    count(*) FILTER (len(good) > 1) AS retried,
    count(*) FILTER (good[-1] AND list_contains(good, false)) AS recovered,
    count(*) FILTER (NOT good[-1]) AS unrecovered,
    max(len(good)) AS max_attempts, sum(micros)::BIGINT AS retry_micros
FROM requests
GROUP BY vendor, data_domain
