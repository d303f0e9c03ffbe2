WITH entries AS (
    SELECT log_id, line_no, regexp_split_to_array(trim(lower(line_text), ' '), ' +') AS words,
        words[1] AS feed, words[2] AS step,
        CASE words[3] WHEN 'written' THEN 'ok' WHEN 'skipped' THEN 'empty' WHEN 'failed' THEN 'failed' END AS status,
        CASE
            WHEN regexp_full_match(words[4], '\d{8}_\d\d:\d\d:\d\d') THEN try_strptime(words[4], '%Y%m%d_%H:%M:%S')
            WHEN regexp_full_match(words[4], '\d{8}_\d{12}') THEN try_strptime(words[4], '%Y%m%d_%H%M%S%f')
        END AS logged_at
    FROM run_log
)
SELECT log_id, feed, step, logged_at, arg_max(status, line_no) AS status, max(line_no) AS line_no,
    count(*) AS entry_count
FROM entries
WHERE len(words) = 4 AND feed IN ('plate', 'reader', 'enrollment', 'inbox')
    AND step IN ('workbook', 'table', 'archive') AND status IS NOT NULL AND logged_at IS NOT NULL
GROUP BY log_id, feed, step, logged_at
