-- uses: plate_results
WITH wells AS (
    SELECT * FROM plate_results JOIN (SELECT file_id, modified_at FROM text_files) USING (file_id)
    WHERE instrument_id || run_date || run_time || well IS NOT NULL
    QUALIFY line_no = max(line_no) OVER (PARTITION BY file_id, well)
), versions AS (
    SELECT file_id,
        lag(file_id) OVER (PARTITION BY instrument_id, run_date, run_time ORDER BY modified_at, file_id) AS previous_id
    FROM (SELECT DISTINCT instrument_id, run_date, run_time, modified_at, file_id FROM wells)
    QUALIFY previous_id IS NOT NULL
)
SELECT file_id, well, previous_id,
    CASE WHEN o.line_no IS NULL THEN 'added' WHEN n.line_no IS NULL THEN 'removed' ELSE 'changed' END AS change_kind,
    o.patient_id AS old_patient_id, n.patient_id AS new_patient_id, o.od AS old_od, n.od AS new_od,
    o.s_co AS old_s_co, n.s_co AS new_s_co, o.well_result AS old_well_result, n.well_result AS new_well_result
FROM (FROM versions JOIN wells USING (file_id)) n
FULL JOIN (FROM versions JOIN (SELECT * RENAME (file_id AS previous_id) FROM wells) USING (previous_id)) o
    USING (file_id, previous_id, well)
WHERE change_kind <> 'changed'
    OR (o.patient_id, o.od, o.s_co, o.well_result) IS DISTINCT FROM (n.patient_id, n.od, n.s_co, n.well_result)
