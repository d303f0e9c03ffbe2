-- uses: plate_wells
SELECT barcode, assay, min(run_date) AS first_run_date, max(ratio) FILTER (run_no = 1) AS first_s_co,
    max(run_no) - 1 AS retest_runs,
    CASE
        WHEN retest_runs = 0 THEN 'not_retested'
        WHEN bool_or(run_no > 1 AND call = 'POS') THEN 'confirmed'
        ELSE 'not_confirmed'
    END AS outcome,
    (min(run_date) FILTER (run_no = 2) - first_run_date)::INT AS days_to_retest
FROM (
    SELECT *, dense_rank() OVER (PARTITION BY barcode, assay ORDER BY run_date, run_time, instrument_id) AS run_no
    FROM plate_wells
    WHERE has_run AND barcode || call || assay IS NOT NULL
)
GROUP BY barcode, assay
HAVING bool_or(run_no = 1 AND call = 'POS')
