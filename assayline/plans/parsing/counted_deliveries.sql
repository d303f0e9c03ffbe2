-- uses: union_feeds
-- The .txt deliveries with their number of rows in each feed.
SELECT text_files.*, coalesce(plate_rows, 0) AS plate_rows, coalesce(reader_rows, 0) AS reader_rows
FROM text_files LEFT JOIN (
    SELECT file_id, count(*) FILTER (feed = 'plate') AS plate_rows, count(*) FILTER (feed = 'reader') AS reader_rows
    FROM union_feeds GROUP BY file_id
) USING (file_id)
WHERE file_path LIKE '%.txt'
