-- uses: text_lines, plate_tables
SELECT file_id, line_no, (place - 1)::INT AS field_no, headings[place] AS heading, field_value
FROM (
    SELECT file_id, line_no, headings, unnest(fields) AS field_value, generate_subscripts(fields, 1) AS place
    FROM text_lines JOIN plate_tables USING (file_id)
    WHERE NOT blank AND line_no > heading_no AND line_no < trailer_no
)
WHERE field_value IS NOT NULL AND NOT list_contains(
    [list_position(headings, known) FOR known IN ['Patient ID', 'Assay', 'Well', 'Flag', 'OD', 'S/CO', 'Result']], place
)
