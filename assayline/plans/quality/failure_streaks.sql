-- uses: run_log_to_audit
WITH attempts AS (
    SELECT *, count(*) FILTER (status = 'ok') OVER steps AS successes, lead(logged_at) OVER steps AS next_at
    FROM run_log_to_audit
    WHERE status <> 'empty' AND step <> 'archive'
    WINDOW steps AS (PARTITION BY log_id, feed, step ORDER BY line_no)
)
SELECT log_id, min(line_no) AS first_line, feed, step, count(*) AS failure_count,
    arg_min(logged_at, line_no) AS first_failed_at, arg_max(logged_at, line_no) AS last_failed_at,
    arg_max_null(next_at, line_no) AS recovered_at
FROM attempts
WHERE status = 'failed'
GROUP BY log_id, feed, step, successes
