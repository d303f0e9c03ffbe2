-- The distinct lines of reader_lines with their fields, missing marks as null.
SELECT *,
    regexp_full_match(line_text, '[ \t]*') AS blank,
    [CASE WHEN regexp_full_match(field, '"([^"]|"")*"') THEN replace(field[2:-2], '""', '"') ELSE field END
        FOR field IN regexp_extract_all(line_text || '|', '("(?:[^"]|"")*"|[^|]*)\|', 1)] AS raw,
    [CASE WHEN field NOT IN ('', 'NA', 'N/A', 'n/a', '#N/A', '#N/A N/A', '#NA', '<NA>', 'NULL', 'null', 'NaN', 'nan',
        '-NaN', '-nan', '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN') THEN field END FOR field IN raw] AS fields
FROM (SELECT DISTINCT export_id, line_no, line_text FROM reader_lines)
