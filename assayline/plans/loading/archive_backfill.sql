-- uses: plate_results, reader_results, valid_plate_rows, valid_reader_rows
WITH versions AS (
    SELECT min(run_at)::DATE AS dateinsert, min(file_id) AS file_id
    FROM load_manifest LEFT JOIN text_files USING (file_path, size_bytes, modified_at)
    WHERE load_status = 'archived' AND ends_with(file_path, '.txt')
    GROUP BY file_path, size_bytes, modified_at
), counted AS (
    SELECT *,
        (SELECT count(*) FROM valid_plate_rows WHERE file_id = versions.file_id) AS plate,
        (SELECT count(*) FROM valid_reader_rows WHERE file_id = versions.file_id) AS reader,
        (SELECT count(*) FROM plate_results WHERE file_id = versions.file_id)
            + (SELECT count(*) FROM reader_results WHERE file_id = versions.file_id) AS parsed
    FROM versions
)
SELECT dateinsert, count(*) AS version_count, count(*) - count(file_id) AS missing_count,
    sum(plate)::BIGINT AS plate_rows, sum(reader)::BIGINT AS reader_rows,
    sum(parsed - plate - reader)::BIGINT AS quarantined_rows
FROM counted GROUP BY dateinsert
