-- uses: block_records
SELECT export_id, line_no, well, sample_id, layout, od_for_cutoff, s_co, cutoff_result, read_date
FROM (
    SELECT *, count(*) FILTER (fields[1] = 'O') OVER (PARTITION BY export_id ORDER BY line_no) AS group_no
    FROM block_records
    WHERE origin = 'lines' AND reason IS NOT NULL
)
QUALIFY fields[1] = 'O' AND ['R 1', 'R 2', 'R 3', 'R 4', 'R 5'] = list(concat(fields[1], ' ', fields[2])) OVER (
    PARTITION BY export_id, group_no ORDER BY line_no ROWS BETWEEN 1 FOLLOWING AND 6 FOLLOWING
)
