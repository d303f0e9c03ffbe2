-- uses: plate_wells
SELECT instrument_id, well, count(*) AS reading_count, median(relative_od) AS median_relative_od
FROM (
    SELECT *, density / median(density) OVER (PARTITION BY instrument_id, run_date, run_time) AS relative_od
    FROM plate_wells
    WHERE barcode IS NOT NULL AND call = 'NEG' AND density > 0 AND has_run AND has_position
)
GROUP BY instrument_id, well
