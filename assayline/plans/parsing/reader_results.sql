-- uses: block_records
SELECT export_id AS file_id, (number // 6)::INT AS block_no,
    well, sample_id, layout, od_for_cutoff, s_co, cutoff_result, read_date
FROM block_records
WHERE origin = 'file' AND reason IS NULL AND number % 6 = 0
