-- uses: text_lines, plate_tables
SELECT file_id, line_no,
    fields[list_position(headings, 'Patient ID')] AS patient_id,
    fields[list_position(headings, 'Assay')] AS assay,
    fields[list_position(headings, 'Well')] AS well,
    fields[list_position(headings, 'Flag')] AS flag,
    fields[list_position(headings, 'OD')] AS od,
    fields[list_position(headings, 'S/CO')] AS s_co,
    fields[list_position(headings, 'Result')] AS well_result,
    instrument_id, run_time, run_date, operator_id
FROM text_lines JOIN plate_tables USING (file_id)
WHERE NOT blank AND line_no > heading_no AND line_no < trailer_no
