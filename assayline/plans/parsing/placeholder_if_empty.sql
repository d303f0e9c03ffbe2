-- uses: reader_results
WITH site_rows AS (
    SELECT site_code, reader_results.* EXCLUDE (file_id, block_no), '2025-02-03' AS dateinsert
    FROM reader_results
    JOIN text_files USING (file_id)
    JOIN drop_folders ON folder_path = regexp_replace(file_path, '[^/]*$', '')
)
SELECT * FROM site_rows
UNION ALL
SELECT DISTINCT site_code, ' ', ' ', ' ', ' ', ' ', ' ', ' ', ' '
FROM drop_folders ANTI JOIN site_rows USING (site_code)
