-- uses: counted_deliveries
SELECT file_id, first(file_id) OVER copies AS original_id,
    if(file_path = first(file_path) OVER copies, 'resent', 'renamed') AS repeat_kind,
    date_sub('second', first(arrived_at) OVER copies, arrived_at) AS delay_seconds,
    plate_rows + reader_rows AS extra_rows
FROM counted_deliveries
WHERE regexp_matches(file_path, 'Evolis|PR4100') AND file_text <> ''
WINDOW copies AS (PARTITION BY file_text ORDER BY arrived_at, file_id)
QUALIFY file_id <> original_id
