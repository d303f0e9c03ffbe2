-- The plate history with its text values interpreted.
SELECT *, upper(trim(patient_id, ' ')) AS typed_id,
    nullif(regexp_extract(typed_id, '^S\d{9}$'), '') AS barcode,
    nullif(regexp_extract(typed_id, '^(NC|PC)$'), '') AS control,
    nullif(regexp_extract(upper(trim(well_result, ' ')), '^(POS|NEG|EQV)$'), '') AS call,
    nullif(regexp_extract(od, '^-?\d{1,9}(\.\d{1,9})?$'), '')::DOUBLE AS density,
    nullif(regexp_extract(s_co, '^-?\d{1,9}(\.\d{1,9})?$'), '')::DOUBLE AS ratio,
    instrument_id || run_date || run_time IS NOT NULL AS has_run,
    regexp_full_match(well, '[A-H]([1-9]|1[0-2])') AS has_position
FROM plate_history
