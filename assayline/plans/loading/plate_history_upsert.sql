-- uses: valid_plate_rows
WITH winners AS (
    SELECT valid_plate_rows.* EXCLUDE (file_id, line_no)
    FROM valid_plate_rows JOIN text_files USING (file_id)
    WHERE instrument_id || run_date || run_time || well IS NOT NULL
    QUALIFY 1 = row_number() OVER (
        PARTITION BY instrument_id, run_date, run_time, well ORDER BY modified_at DESC, file_id DESC, line_no DESC
    )
)
SELECT * FROM plate_history ANTI JOIN winners USING (instrument_id, run_date, run_time, well)
UNION ALL
SELECT * FROM winners
