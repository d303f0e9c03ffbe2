-- uses: assemble_table_cells
WITH lines AS (
    SELECT doc_id, page_no, table_no, row_no,
        max(nullif(cell_text, '')) FILTER (col_no = 0) AS row_id,
        max(nullif(cell_text, '')) FILTER (col_no = 1) AS sample_id,
        max(nullif(cell_text, '')) FILTER (col_no = 2) AS subj_age,
        max(nullif(cell_text, '')) FILTER (col_no = 3) AS subj_sex,
        max(nullif(cell_text, '')) FILTER (col_no = 4) AS sample_antibodies,
        max(nullif(cell_text, '')) FILTER (col_no = 5) AS samp_type,
        max(nullif(cell_text, '')) FILTER (col_no = 6) AS anticoagulant,
        max(nullif(cell_text, '')) FILTER (col_no = 7) AS collect_date,
        max(nullif(cell_text, '')) FILTER (col_no = 8) AS storage_temp,
        max(nullif(cell_text, '')) FILTER (col_no = 9) AS enroll_date,
        max(nullif(cell_text, '')) FILTER (col_no = 10) AS enrolled_by,
        max(nullif(cell_text, '')) FILTER (col_no = 11) AS comments,
        max(nullif(cell_text, '')) FILTER (col_no = 12) AS all_tests_excluded
    FROM assemble_table_cells
    WHERE row_no >= 2
    GROUP BY doc_id, page_no, table_no, row_no
    HAVING count(*) = 13 AND subj_age IS NOT NULL
)
SELECT doc_id,
    (row_number() OVER (PARTITION BY doc_id ORDER BY page_no, table_no, row_no) - 1)::INT AS record_no,
    page_no, page_no = 1 AND table_no = 0 AS in_first_table, * EXCLUDE (doc_id, page_no, table_no, row_no)
FROM lines
