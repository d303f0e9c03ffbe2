-- uses: watched_deliveries
SELECT suffix, delivery_id, site_code, file_name, size_bytes,
    row_number() OVER (PARTITION BY site_code, suffix ORDER BY folder_rank, file_name, delivery_id) - 1 AS scan_no,
    CASE
        WHEN suffix = '.pdf' THEN 'enrollment'
        WHEN contains(file_path, 'Evolis') AND contains(file_path, 'PR4100') THEN 'plate+reader'
        WHEN contains(file_path, 'Evolis') THEN 'plate'
        WHEN contains(file_path, 'PR4100') THEN 'reader'
        ELSE 'unrouted'
    END AS feeds
FROM watched_deliveries
WHERE kind = suffix
