-- Each entry's values as either replay would see them. It is loaded by the first in which none is invalid.
WITH layouts(feed, names, history_rows) AS (
    SELECT 'plate', ['patient_id', 'assay', 'well', 'flag', 'od', 's_co', 'well_result', 'instrument_id', 'run_time',
        'run_date', 'operator_id'], count(*) FROM plate_history
    UNION ALL
    SELECT 'reader', ['well', 'sample_id', 'layout', 'od_for_cutoff', 's_co', 'cutoff_result', 'read_date'], count(*)
    FROM reader_history
    UNION ALL
    SELECT 'enrollment', ['row_id', 'sample_id', 'subj_age', 'subj_sex', 'sample_antibodies', 'samp_type',
        'anticoagulant', 'collect_date', 'storage_temp', 'enroll_date', 'enrolled_by', 'comments', 'all_tests_excluded'],
        count(*) FROM enrollment_history
), parsed AS (
    SELECT entry_id, replay, unnest(names) AS name, unnest(row_values) AS written, unnest(range(len(names))) AS place
    FROM quarantined_rows JOIN layouts USING (feed), unnest([1, 2]) AS replays(replay)
    WHERE len(row_values) = len(names)
), corrected AS (
    SELECT parsed.entry_id, replay, name, place, if(correction_id IS NULL, written, new_value) AS text,
        CASE
            WHEN text IS NULL THEN name = 'subj_age'
            WHEN name IN ('run_date', 'collect_date', 'enroll_date')
                THEN NOT regexp_full_match(text, '\d{1,2}/\d{1,2}/\d{4}') OR try_strptime(text, '%m/%d/%Y') IS NULL
            WHEN name = 'row_id' THEN NOT regexp_full_match(text, '[+-]?\d+') OR try_cast(text AS INT) IS NULL
            ELSE length(text) > if(name = 'comments', 4000, 50)
        END AS invalid
    FROM parsed LEFT JOIN corrections ON corrections.entry_id = parsed.entry_id AND column_name = name
        AND (replay = 2 OR corrected_at < TIMESTAMP '2024-06-01')
    QUALIFY row_number() OVER (PARTITION BY parsed.entry_id, replay, name ORDER BY corrected_at DESC, correction_id DESC) = 1
), judged AS (
    SELECT entry_id, replay, first(name ORDER BY place) FILTER (invalid) AS fault,
        string_agg(coalesce(text, '(null)'), '|' ORDER BY place) AS joined
    FROM corrected GROUP BY entry_id, replay
), decided AS (
    SELECT DISTINCT ON (entry_id) * FROM judged WHERE fault IS NULL OR replay = 2 ORDER BY entry_id, replay
)
SELECT entry_id, feed, if(fault IS NULL, replay, NULL) AS replay_no, if(replay IS NULL, 'malformed', fault) AS reason,
    coalesce(joined, array_to_string([coalesce(own, '(null)') FOR own IN row_values], '|'), '') AS row_text,
    history_rows + count(replay) FILTER (fault IS NULL) OVER (PARTITION BY feed) AS table_rows
FROM quarantined_rows LEFT JOIN decided USING (entry_id) LEFT JOIN layouts USING (feed)
