-- uses: plate_wells, enrollments
WITH antibodies AS (
    SELECT barcode, trim(unnest(regexp_split_to_array(sample_antibodies, '[,;]')), ' ') AS antibody
    FROM (FROM enrollments QUALIFY dateinsert = max(dateinsert) OVER (PARTITION BY barcode))
)
SELECT antibody, assay, count(DISTINCT barcode) AS tested_samples,
    count(DISTINCT barcode) FILTER (call = 'POS') AS reactive_samples,
    reactive_samples / tested_samples AS reactive_rate
FROM antibodies JOIN plate_wells USING (barcode)
WHERE antibody <> '' AND assay IS NOT NULL AND call IS NOT NULL
GROUP BY antibody, assay
