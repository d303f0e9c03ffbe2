-- uses: enrollments, plate_wells, reader_readings
SELECT barcode, count(enrolled) AS enrollment_rows, count(plated) AS plate_rows, count(read) AS reader_rows,
    min(collect_date) AS collected_on, min(tested_on) AS first_tested_on,
    CASE
        WHEN enrollment_rows = 0 THEN 'not_enrolled'
        WHEN plate_rows = 0 AND reader_rows = 0 THEN 'not_tested'
        WHEN first_tested_on < collected_on THEN 'tested_before_collection'
        ELSE 'ok'
    END AS status
FROM (
    SELECT barcode, true AS enrolled, collect_date FROM enrollments
    UNION ALL BY NAME SELECT barcode, true AS plated, run_date AS tested_on FROM plate_wells
    UNION ALL BY NAME SELECT barcode, true AS read, read_on AS tested_on FROM reader_readings
)
WHERE barcode IS NOT NULL
GROUP BY barcode
