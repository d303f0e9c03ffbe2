-- uses: plate_tables, block_records
-- One row per .txt delivery and feed that its path names, with the reason if it gives no data.
SELECT * FROM (
    SELECT 'plate' AS feed, file_id, file_path,
        CASE WHEN file_text IS NULL THEN 'unreadable' WHEN heading_no IS NULL THEN 'no_headings' END AS reason
    FROM text_files LEFT JOIN plate_tables USING (file_id)
    WHERE contains(file_path, 'Evolis')
    UNION ALL
    SELECT 'reader', file_id, file_path, if(file_text IS NULL, 'unreadable', reason)
    FROM text_files LEFT JOIN (FROM block_records WHERE origin = 'file' AND number = 0) ON export_id = file_id
    WHERE contains(file_path, 'PR4100')
    UNION ALL
    SELECT 'none', file_id, file_path, 'unrouted' FROM text_files WHERE NOT regexp_matches(file_path, 'Evolis|PR4100')
)
WHERE file_path LIKE '%.txt'
