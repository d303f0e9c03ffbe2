-- uses: enrollments, plate_wells, reader_readings
WITH suspects AS (
    SELECT typed_id, count(*) AS result_rows
    FROM (SELECT typed_id, barcode FROM plate_wells UNION ALL SELECT typed_id, barcode FROM reader_readings)
    WHERE barcode IS NULL AND typed_id NOT IN ('', 'NC', 'PC')
    GROUP BY typed_id
)
SELECT typed_id, result_rows, count(barcode) AS candidate_count, min(barcode) AS first_candidate,
    max(barcode) AS last_candidate
FROM suspects LEFT JOIN (SELECT DISTINCT barcode FROM enrollments)
    ON levenshtein(regexp_replace(typed_id, '[^S0-9]', '?', 'g'), barcode) = 1
GROUP BY typed_id, result_rows
