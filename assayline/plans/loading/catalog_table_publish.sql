-- uses: plate_table_load, reader_table_load, enrollment_table_load
WITH stored AS (
    SELECT 'plate' AS feed, patient_id AS sample, dateinsert::DATE AS loaded_on,
        [patient_id, assay, well, flag, od, s_co, well_result, instrument_id, run_time, run_date::VARCHAR,
            operator_id] AS row_values
    FROM plate_table_load
    UNION ALL
    SELECT 'reader', sample_id, dateinsert::DATE,
        [well, sample_id, layout, od_for_cutoff, s_co, cutoff_result, read_date]
    FROM reader_table_load
    UNION ALL
    SELECT 'enrollment', sample_id, dateinsert::DATE,
        [row_id::VARCHAR, sample_id, subj_age, subj_sex, sample_antibodies, samp_type, anticoagulant,
            collect_date::VARCHAR, storage_temp, enroll_date::VARCHAR, enrolled_by, comments, all_tests_excluded]
    FROM enrollment_table_load
)
SELECT feed, nullif(regexp_extract(upper(trim(sample, ' ')), '^S[0-9]{9}$'), '') AS barcode,
    array_to_string([coalesce(value, '(null)') FOR value IN row_values], '|') AS row_text, loaded_on,
    if(barcode IS NULL, 0, count(DISTINCT feed) OVER (PARTITION BY barcode))::INT AS feed_count
FROM stored
