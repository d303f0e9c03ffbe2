-- uses: shipped_lines
WITH sectioned AS (
    SELECT *, max(line_no) FILTER (fields[1] = 'P') OVER (PARTITION BY export_id ORDER BY line_no) AS section_line
    FROM shipped_lines
), samples AS (
    SELECT export_id, section_line, arg_min_null(fields[4], line_no) AS sample_id
    FROM sectioned WHERE fields[1] = 'R' AND fields[2] = '1' GROUP BY ALL
)
SELECT export_id, line_no, section_line, sample_id, fields[4] AS comment_text
FROM sectioned LEFT JOIN samples USING (export_id, section_line)
WHERE fields[1] = 'C'
