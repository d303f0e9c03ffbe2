-- uses: block_records
SELECT DISTINCT 'reader' AS feed, export_id AS source_id, reason
FROM block_records WHERE origin = 'lines' AND reason IS NOT NULL
UNION ALL
SELECT 'enrollment', doc_id, if(last_col_no IS NULL, 'no_table', 'wrong_width')
FROM (SELECT doc_id, max(col_no) FILTER (page_no = 1 AND table_no = 0) AS last_col_no FROM pdf_cells GROUP BY doc_id)
WHERE last_col_no IS DISTINCT FROM 12
