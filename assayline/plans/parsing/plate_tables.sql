-- uses: text_lines
-- One row per plate report that has any line: its header values and where its table starts and ends.
SELECT file_id,
    min(line_no) FILTER (line_no >= 23 AND NOT blank) AS heading_no,
    max(line_no) FILTER (line_no >= 23 AND NOT blank) AS trailer_no,
    arg_min(line, line_no) FILTER (line_no >= 23 AND NOT blank) AS heading_line,
    arg_min(raw, line_no) FILTER (line_no >= 23 AND NOT blank) AS headings,
    arg_max_null(fields[2], line_no) FILTER (line_no IN (1, 2, 3, 5) AND raw[1] = 'Instrument ID:') AS instrument_id,
    arg_max_null(fields[2], line_no) FILTER (line_no IN (1, 2, 3, 5) AND raw[1] = 'Time:') AS run_time,
    arg_max_null(fields[2], line_no) FILTER (line_no IN (1, 2, 3, 5) AND raw[1] = 'DATE:') AS run_date,
    arg_max_null(fields[2], line_no) FILTER (line_no IN (1, 2, 3, 5) AND raw[1] = 'Operator:') AS operator_id
FROM text_lines
WHERE contains(file_path, 'Evolis')
GROUP BY file_id
