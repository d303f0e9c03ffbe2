-- uses: valid_enrollment_rows
SELECT * EXCLUDE (doc_id, row_no) FROM valid_enrollment_rows
