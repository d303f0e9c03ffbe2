-- uses: enrollments, plate_wells, reader_readings
WITH excluded AS (
    SELECT barcode FROM enrollments
    QUALIFY dateinsert = max(dateinsert) OVER (PARTITION BY barcode) AND upper(trim(all_tests_excluded, ' ')) = 'YES'
)
SELECT feed, dateinsert, count(*) AS rows_before, count(*) FILTER (barcode IN (FROM excluded)) AS rows_deleted,
    rows_before - rows_deleted AS rows_after
FROM (
    SELECT 'plate' AS feed, dateinsert, barcode FROM plate_wells
    UNION ALL
    SELECT 'reader', dateinsert, barcode FROM reader_readings
)
GROUP BY feed, dateinsert
