-- uses: enrollment_records, rejected_values
SELECT * REPLACE (
        try_cast(row_id AS INT) AS row_id,
        try_strptime(collect_date, '%m/%d/%Y')::DATE AS collect_date,
        try_strptime(enroll_date, '%m/%d/%Y')::DATE AS enroll_date
    ),
    TIMESTAMP '2025-02-03 04:05:06' AS dateinsert
FROM enrollment_records ANTI JOIN rejected_values ON feed = 'enrollment' AND source_id = doc_id AND item_no = row_no
