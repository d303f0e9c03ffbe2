-- uses: block_records
SELECT export_id, number // 6 AS block_no, well, sample_id, layout, od_for_cutoff, s_co, cutoff_result, read_date
FROM block_records
WHERE origin = 'lines' AND reason IS NULL AND number % 6 = 0
