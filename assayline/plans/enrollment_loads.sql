-- uses: enrollments
-- The greatest row of each barcode in each load.
SELECT * FROM enrollments
QUALIFY 1 = row_number() OVER (
    PARTITION BY barcode, dateinsert
    ORDER BY row_id DESC, sample_id DESC, subj_age DESC, subj_sex DESC, sample_antibodies DESC, samp_type DESC,
        anticoagulant DESC, collect_date DESC, storage_temp DESC, enroll_date DESC, enrolled_by DESC, comments DESC,
        all_tests_excluded DESC
)
