-- uses: valid_enrollment_rows, current_enrollments
WITH winners AS (
    SELECT upper(trim(sample_id, ' ')) AS barcode, * EXCLUDE (doc_id, row_no)
    FROM valid_enrollment_rows
    WHERE regexp_full_match(barcode, 'S\d{9}')
    QUALIFY row_number() OVER (PARTITION BY barcode ORDER BY doc_id DESC, row_no DESC) = 1
)
SELECT *, 'kept' AS merge_action FROM current_enrollments ANTI JOIN winners USING (barcode)
UNION ALL
SELECT *, if(barcode IN (SELECT barcode FROM current_enrollments), 'updated', 'inserted') FROM winners
