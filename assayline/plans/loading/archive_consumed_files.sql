WITH versions AS (
    SELECT file_path, size_bytes, modified_at, '_20250203_040506000000.txt' AS ending
    FROM text_files WHERE file_path LIKE '%.txt'
    UNION
    SELECT file_path, size_bytes, modified_at, '_20250203_040506.pdf' FROM pdf_files WHERE file_path LIKE '%.pdf'
)
SELECT file_path, size_bytes, modified_at, if(name LIKE 'arc%', name, 'arc_' || name[:-5] || ending) AS archive_name,
    count(*) OVER (PARTITION BY archive_name) AS same_name_count
FROM (SELECT *, regexp_extract(file_path, '[^/]*$') AS name FROM versions)
