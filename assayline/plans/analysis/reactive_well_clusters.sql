-- uses: plate_wells
WITH RECURSIVE reactive AS (
    SELECT DISTINCT instrument_id, run_date, run_time, well, ascii(well) * 100 + try_cast(well[2:] AS INT) AS place
    FROM plate_wells
    WHERE barcode IS NOT NULL AND call = 'POS' AND has_run AND has_position
), reached AS (
    SELECT *, place AS origin FROM reactive
    UNION
    SELECT reactive.*, origin FROM reached JOIN reactive USING (instrument_id, run_date, run_time)
    WHERE abs(reactive.place - reached.place) IN (1, 100)
)
SELECT instrument_id, run_date, run_time, arg_min(well, place) AS first_well,
    string_agg(well, ',' ORDER BY place) AS wells, count(*)::INT AS well_count
FROM reached
GROUP BY instrument_id, run_date, run_time, origin
HAVING origin = min(place) AND well_count >= 3
