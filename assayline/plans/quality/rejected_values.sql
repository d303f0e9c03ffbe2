-- uses: parsed_values
SELECT feed, source_id, item_no, column_name,
    CASE
        WHEN column_name IN ('run_date', 'collect_date', 'enroll_date') THEN 'bad_date'
        WHEN column_name = 'row_id' THEN 'bad_integer'
        ELSE 'too_long'
    END AS reason,
    raw_value
FROM parsed_values
WHERE raw_value IS NOT NULL AND CASE reason
    WHEN 'bad_date'
        THEN NOT regexp_full_match(raw_value, '\d{1,2}/\d{1,2}/\d{4}') OR try_strptime(raw_value, '%m/%d/%Y') IS NULL
    WHEN 'bad_integer' THEN NOT regexp_full_match(raw_value, '[+-]?\d+') OR try_cast(raw_value AS INT) IS NULL
    ELSE length(raw_value) > if(column_name = 'comments', 4000, 50)
END
