-- uses: text_lines, shipped_lines
-- The numbered block records of all reader exports, delivered as a 'file' or as 'lines'.
-- Each carries the values of the block that would start at it, and the reason if its export is misaligned.
WITH records AS (
    SELECT * FROM (
        SELECT 'file' AS origin, file_id AS export_id, line_no, blank, fields
        FROM text_lines WHERE contains(file_path, 'PR4100')
        UNION ALL
        SELECT 'lines', export_id, line_no, blank, fields FROM shipped_lines
    )
    WHERE line_no >= 2 AND NOT blank AND coalesce(fields[1], '') NOT IN ('P', 'C', 'L')
), stamps AS (
    SELECT stamp,
        regexp_extract(stamp, '^[+-]?(\d*)\.?(\d*)[eE]?(.*)', ['whole', 'fraction', 'exponent']) AS parts,
        coalesce(try_cast(parts['exponent'] AS INT), 0) - length(parts['fraction']) AS shift,
        repeat('0', greatest(1 - shift, 1)) || parts['whole'] || parts['fraction'] || repeat('0', shift) AS digits,
        left(digits, length(digits) + least(shift, 0)) AS kept,
        rtrim(substr(digits, length(kept) + 1), '0') AS rest,
        (kept::BIGNUM + (rest > '5' OR rest = '5' AND right(kept, 1)::INT % 2 = 1)::INT::BIGNUM)::VARCHAR AS size,
        if(starts_with(stamp, '-') AND size <> '0', '-', '') || size AS read_date
    FROM (
        SELECT DISTINCT fields[7] AS stamp FROM records
        WHERE regexp_full_match(stamp, '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?') AND isfinite(try_cast(stamp AS DOUBLE))
    )
), numbered AS (
    SELECT origin, export_id, line_no, fields, row_number() OVER export - 1 AS number,
        number < 6 OR fields[1] IS NOT DISTINCT FROM lag(fields[1], 6) OVER export AS repeats_tag,
        split(trim(lead(fields[3], 1) OVER export, '^BRSAt'), '^')[2] AS well,
        lead(fields[4], 1) OVER export AS sample_id,
        lead(fields[4], 2) OVER export AS layout,
        lead(fields[4], 3) OVER export AS od_for_cutoff,
        lead(fields[4], 4) OVER export AS s_co,
        lead(fields[4], 5) OVER export AS cutoff_result,
        read_date
    FROM records LEFT JOIN stamps ON stamp = fields[7]
    WINDOW export AS (PARTITION BY origin, export_id ORDER BY line_no)
)
SELECT *, CASE
        WHEN count(*) OVER export % 6 <> 0 THEN 'incomplete_block'
        WHEN NOT bool_and(repeats_tag) OVER export THEN 'tags_differ'
    END AS reason
FROM numbered
WINDOW export AS (PARTITION BY origin, export_id)
