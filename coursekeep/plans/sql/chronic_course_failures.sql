-- Courses that failed in at least two runs, with their streaks of failures.
WITH tries AS (
    SELECT r.vendor, c.course_id, c.error_message, c.status <> 'completed' AS failed,
        row_number() OVER (PARTITION BY r.vendor, c.course_id ORDER BY r.started_at, r.run_id)
            AS place
    FROM run_courses c JOIN runs r ON r.run_id = c.run_id
    WHERE c.status IN ('completed', 'failed', 'retryable_failed', 'terminal_failed')
), streaks AS (
    SELECT *, place - coalesce(max(place) FILTER (NOT failed)
        OVER (PARTITION BY vendor, course_id ORDER BY place), 0) AS streak
    FROM tries
)
SELECT vendor, course_id, count(*) AS tries, count(*) FILTER (failed) AS failures,
    max(streak) AS longest_streak, arg_max(streak, place) AS current_streak,
    arg_max_null(error_message, place) FILTER (failed) AS last_error
FROM streaks
GROUP BY vendor, course_id
HAVING failures >= 2
