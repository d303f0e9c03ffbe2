-- uses: reader_results, rejected_values
SELECT *, DATE '2025-02-03' AS dateinsert
FROM reader_results ANTI JOIN rejected_values ON feed = 'reader' AND source_id = file_id AND item_no = block_no
