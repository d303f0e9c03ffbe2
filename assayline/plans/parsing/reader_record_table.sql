-- uses: text_lines, block_records
SELECT file_id, line_no, fields[1] AS tag,
    split(trim(fields[3], '^BRSAt'), '^')[1] AS test_name,
    split(trim(fields[3], '^BRSAt'), '^')[2] AS component,
    fields[4] AS record_value, (number // 6)::INT AS block_no, (number % 6)::INT AS slot
FROM text_lines
LEFT JOIN (SELECT export_id AS file_id, line_no, number FROM block_records WHERE origin = 'file')
    USING (file_id, line_no)
WHERE contains(file_path, 'PR4100') AND line_no >= 2 AND NOT blank
