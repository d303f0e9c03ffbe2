-- uses: valid_plate_rows
SELECT * EXCLUDE (file_id, line_no) FROM valid_plate_rows
