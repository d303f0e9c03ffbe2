-- uses: enrollment_loads
WITH starts AS (
    SELECT *, (subj_age, subj_sex, sample_antibodies, collect_date, storage_temp, all_tests_excluded) AS tracked
    FROM enrollment_loads
    QUALIFY tracked IS DISTINCT FROM lag(tracked) OVER (PARTITION BY barcode ORDER BY dateinsert)
)
SELECT barcode, (row_number() OVER versions)::INT AS version_no, dateinsert AS valid_from,
    lead(dateinsert) OVER versions AS valid_to,
    subj_age, subj_sex, sample_antibodies, collect_date, storage_temp, all_tests_excluded
FROM starts
WINDOW versions AS (PARTITION BY barcode ORDER BY dateinsert)
