-- uses: text_lines
SELECT file_id,
    arg_max_null(fields[2], line_no) FILTER (raw[1] = 'Instrument ID:') AS instrument_id,
    arg_max_null(fields[2], line_no) FILTER (raw[1] = 'Time:') AS run_time,
    arg_max_null(fields[2], line_no) FILTER (raw[1] = 'DATE:') AS run_date,
    arg_max_null(fields[2], line_no) FILTER (raw[1] = 'Operator:') AS operator_id,
    arg_max_null(fields[2], line_no) FILTER (raw[1] = 'Plate:') AS plate_name,
    arg_max_null(fields[2], line_no) FILTER (raw[1] = 'Protocol:') AS protocol,
    arg_max_null(fields[2], line_no) FILTER (raw[1] = 'Kit lot:') AS kit_lot,
    arg_max_null(fields[2], line_no) FILTER (raw[1] = 'Kit expiry:') AS kit_expiry,
    arg_max_null(fields[2], line_no) FILTER (raw[1] = 'Cutoff:') AS cutoff,
    arg_max_null(fields[2], line_no) FILTER (raw[1] = 'Software:') AS software
FROM text_files LEFT JOIN (SELECT * EXCLUDE file_path FROM text_lines WHERE line_no < 23) USING (file_id)
WHERE file_path LIKE '%.txt' AND contains(file_path, 'Evolis')
GROUP BY file_id
