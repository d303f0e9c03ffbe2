-- uses: plate_wells
SELECT *, (count(*) OVER baseline)::INT AS baseline_runs,
    CASE WHEN baseline_runs >= 5 THEN avg(mean_od) OVER baseline END AS baseline_mean,
    CASE WHEN baseline_runs >= 5 THEN stddev_samp(mean_od) OVER baseline END AS baseline_sd,
    abs(mean_od - baseline_mean) > 3 * baseline_sd + 1e-9 AS out_of_control
FROM (
    SELECT instrument_id, assay, run_date, run_time, avg(density) AS mean_od
    FROM plate_wells
    WHERE control = 'PC' AND has_run AND assay IS NOT NULL AND density IS NOT NULL
    GROUP BY ALL
)
WINDOW baseline AS (
    PARTITION BY instrument_id, assay ORDER BY run_date, run_time ROWS BETWEEN 20 PRECEDING AND 1 PRECEDING
)
