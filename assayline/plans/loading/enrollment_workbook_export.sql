-- uses: enrollment_records
WITH records AS (
    SELECT (number // 1048574)::INT AS book_no, (number % 1048574 + 3)::INT AS sheet_row,
        * EXCLUDE (number, doc_id, row_no)
    FROM (SELECT *, row_number() OVER (ORDER BY doc_id, row_no) - 1 AS number FROM enrollment_records)
)
SELECT * FROM records
UNION ALL
SELECT DISTINCT book_no, 2, '-1', repeat('X', 8), repeat('X', 3), repeat('X', 3), repeat('X', 13), repeat('X', 6),
    repeat('X', 11), '1/1/2001', repeat('X', 4), '1/1/2001', repeat('x', 5), repeat('x', 380), repeat('X', 3)
FROM records
