-- The lines, filled or not, of each document's first table, if that is a form on page 1.
SELECT doc_id, row_no,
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
FROM (FROM pdf_cells WHERE table_no = 0 AND page_no = 1 QUALIFY max(col_no) OVER (PARTITION BY doc_id) = 12)
WHERE row_no >= 2
GROUP BY doc_id, row_no
