-- uses: parsed_values
SELECT feed, column_name,
    sum(n)::BIGINT AS row_count,
    sum(if(raw_value IS NULL, n, 0))::BIGINT AS null_count,
    count(raw_value) AS distinct_count,
    sum(if(regexp_full_match(raw_value, '-?\d{1,9}(\.\d{1,9})?'), n, 0))::BIGINT AS numeric_count,
    max(length(raw_value))::INT AS max_length,
    first(raw_value ORDER BY n DESC, raw_value) FILTER (raw_value IS NOT NULL) AS top_value,
    max(if(raw_value IS NULL, 0, n)) AS top_count
FROM (SELECT feed, column_name, raw_value, count(*) AS n FROM parsed_values GROUP BY ALL)
GROUP BY feed, column_name
