-- uses: enrollment_records, union_feeds
WITH enrolled AS (
    SELECT upper(trim(sample_id, ' ')) AS barcode, subj_age, subj_sex, sample_antibodies, collect_date,
        all_tests_excluded
    FROM enrollment_records
    WHERE regexp_full_match(barcode, 'S\d{9}')
    QUALIFY row_number() OVER (PARTITION BY barcode ORDER BY doc_id DESC, row_no DESC) = 1
), latest AS (
    SELECT *, upper(trim(sample_id, ' ')) AS barcode, count(*) OVER (PARTITION BY feed, barcode) AS n
    FROM union_feeds JOIN (SELECT file_id, modified_at FROM text_files) USING (file_id)
    QUALIFY row_number() OVER (PARTITION BY feed, barcode ORDER BY modified_at DESC, file_id DESC, item_no DESC) = 1
)
SELECT enrolled.*,
    coalesce(p.n, 0) AS plate_rows, p.assay AS plate_assay, p.s_co AS plate_s_co, p.result_text AS plate_result,
    coalesce(r.n, 0) AS reader_rows, r.s_co AS reader_s_co, r.result_text AS reader_result
FROM enrolled
LEFT JOIN (FROM latest WHERE feed = 'plate') p USING (barcode)
LEFT JOIN (FROM latest WHERE feed = 'reader') r USING (barcode)
