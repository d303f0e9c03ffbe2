-- uses: valid_reader_rows
SELECT * FROM reader_history
UNION ALL
SELECT * EXCLUDE (file_id, block_no)
FROM valid_reader_rows n ANTI JOIN reader_history h
    ON n.sample_id IS NOT DISTINCT FROM h.sample_id AND n.well IS NOT DISTINCT FROM h.well
    AND n.read_date IS NOT DISTINCT FROM h.read_date
QUALIFY row_number() OVER (PARTITION BY n.sample_id, n.well, n.read_date ORDER BY file_id, block_no) = 1
