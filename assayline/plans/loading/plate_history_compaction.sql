SELECT *, coalesce(strftime(run_date, '%Y-%m'), 'unknown') AS run_month
FROM (SELECT DISTINCT * FROM plate_history)
QUALIFY instrument_id || run_date || run_time || well IS NULL OR 1 = row_number() OVER (
    PARTITION BY instrument_id, run_date, run_time, well
    ORDER BY dateinsert DESC, patient_id DESC, assay DESC, flag DESC, od DESC, s_co DESC, well_result DESC,
        operator_id DESC
)
