-- uses: plate_wells
SELECT depth::INT AS group_depth,
    if(depth >= 1, coalesce(assay, '(none)'), '(all)') AS assay,
    if(depth >= 2, coalesce(instrument_id, '(none)'), '(all)') AS instrument_id,
    if(depth >= 3, coalesce(strftime(run_date, '%Y-%m'), '(none)'), '(all)') AS run_month,
    count(*) AS well_count, count(DISTINCT barcode) AS sample_count,
    count(*) FILTER (call = 'POS') AS reactive_wells, count(*) FILTER (call = 'EQV') AS equivocal_wells,
    reactive_wells / well_count AS reactive_rate
FROM (
    SELECT DISTINCT * EXCLUDE dateinsert, unnest(range(4)) AS depth FROM plate_wells WHERE barcode || call IS NOT NULL
)
GROUP BY 1, 2, 3, 4
