-- The deliveries that lie directly in a drop folder that picks up their suffix, and the kind of file that they came as.
SELECT *, regexp_extract(file_path, '[^/]*$') AS file_name
FROM (
    SELECT '.txt' AS kind, file_id AS delivery_id, file_path, size_bytes, modified_at, arrived_at FROM text_files
    UNION ALL
    SELECT '.pdf', doc_id, file_path, size_bytes, modified_at, arrived_at FROM pdf_files
)
JOIN drop_folders ON folder_path = regexp_replace(file_path, '[^/]*$', '')
WHERE ends_with(file_path, suffix)
