-- The reader history with its text values interpreted.
SELECT *, upper(trim(sample_id, ' ')) AS typed_id,
    nullif(regexp_extract(typed_id, '^S\d{9}$'), '') AS barcode,
    nullif(regexp_extract(upper(trim(cutoff_result, ' ')), '^(POS|NEG|EQV)$'), '') AS call,
    nullif(regexp_extract(s_co, '^-?\d{1,9}(\.\d{1,9})?$'), '')::DOUBLE AS ratio,
    try_strptime(regexp_extract(read_date, '^\d{8}'), '%Y%m%d')::DATE AS read_on
FROM reader_history
