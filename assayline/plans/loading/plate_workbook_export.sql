-- uses: plate_results
SELECT folder_path, (number // 1048575)::INT AS book_no, (number % 1048575 + 2)::INT AS sheet_row,
    * EXCLUDE (folder_path, number, file_id, line_no)
FROM (
    SELECT plate_results.*, regexp_replace(file_path, '[^/]*$', '') AS folder_path,
        row_number() OVER (PARTITION BY folder_path ORDER BY file_id, line_no) - 1 AS number
    FROM plate_results JOIN text_files USING (file_id)
)
