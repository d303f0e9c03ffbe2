-- uses: plate_tables
WITH compared AS (
    SELECT *,
        heading_line <> lag(heading_line) OVER (PARTITION BY instrument_id ORDER BY modified_at, file_id) AS changed
    FROM plate_tables JOIN text_files USING (file_id)
    WHERE instrument_id IS NOT NULL AND heading_line IS NOT NULL
), numbered AS (
    SELECT *, count(*) FILTER (changed) OVER (PARTITION BY instrument_id ORDER BY modified_at, file_id) AS period_no
    FROM compared
)
SELECT instrument_id, period_no, heading_line, min(modified_at) AS first_modified, max(modified_at) AS last_modified,
    count(*) AS report_count, heading_line = 'Patient ID|Assay|Well|Flag|OD|S/CO|Result' AS is_standard
FROM numbered
GROUP BY instrument_id, period_no, heading_line
