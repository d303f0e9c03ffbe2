-- uses: plate_wells, reader_readings
WITH plate AS (
    SELECT barcode, assay, bool_or(call = 'POS') AS p FROM plate_wells
    WHERE call <> 'EQV' AND assay IS NOT NULL GROUP BY ALL
), reader AS (
    SELECT barcode, bool_or(call = 'POS') AS r FROM reader_readings WHERE call <> 'EQV' GROUP BY ALL
)
SELECT * EXCLUDE by_chance, (agreement - by_chance) / nullif(1 - by_chance, 0) AS kappa
FROM (
    SELECT assay, count(*) FILTER (p AND r) AS both_positive, count(*) FILTER (p AND NOT r) AS plate_only,
        count(*) FILTER (r AND NOT p) AS reader_only, count(*) FILTER (NOT p AND NOT r) AS both_negative,
        avg((p = r)::INT) AS agreement,
        avg(p::INT) * avg(r::INT) + (1 - avg(p::INT)) * (1 - avg(r::INT)) AS by_chance
    FROM plate JOIN reader USING (barcode)
    GROUP BY assay
)
