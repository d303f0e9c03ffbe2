-- Every line of every .txt delivery, with its fields as written (raw) and with missing marks as null (fields).
WITH lines AS (
    SELECT file_id, file_path, unnest(parts) AS line, (generate_subscripts(parts, 1) - 1)::INT AS line_no
    FROM (
        SELECT *, regexp_split_to_array(regexp_replace(file_text, '(\r\n|\n|\r)$', ''), '\r\n|\n|\r') AS parts
        FROM text_files
        WHERE file_path LIKE '%.txt' AND file_text <> ''
    )
)
SELECT *,
    regexp_full_match(line, '[ \t]*') AS blank,
    [CASE WHEN regexp_full_match(field, '"([^"]|"")*"') THEN replace(field[2:-2], '""', '"') ELSE field END
        FOR field IN regexp_extract_all(line || '|', '("(?:[^"]|"")*"|[^|]*)\|', 1)] AS raw,
    [CASE WHEN field NOT IN ('', 'NA', 'N/A', 'n/a', '#N/A', '#N/A N/A', '#NA', '<NA>', 'NULL', 'null', 'NaN', 'nan',
        '-NaN', '-nan', '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN') THEN field END FOR field IN raw] AS fields
FROM lines
