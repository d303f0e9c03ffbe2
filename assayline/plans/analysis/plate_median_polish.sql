-- uses: plate_wells
WITH RECURSIVE polished AS (
    SELECT instrument_id, run_date, run_time, well, avg(density) AS raw_od, raw_od AS residual, 0 AS half_sweeps
    FROM plate_wells
    WHERE barcode IS NOT NULL AND density IS NOT NULL AND has_run AND has_position
    GROUP BY instrument_id, run_date, run_time, well
    UNION ALL
    SELECT instrument_id, run_date, run_time, well, raw_od,
        residual - median(residual) OVER (
            PARTITION BY instrument_id, run_date, run_time, if(half_sweeps % 2 = 0, well[1], well[2:])
        ),
        half_sweeps + 1
    FROM polished WHERE half_sweeps < 20
)
SELECT instrument_id, run_date, run_time, well, raw_od, if(abs(corrected) <= 1e-9, 0, corrected) AS corrected_od
FROM (
    SELECT *, residual + median(raw_od) OVER (PARTITION BY instrument_id, run_date, run_time) AS corrected
    FROM polished WHERE half_sweeps = 20
)
