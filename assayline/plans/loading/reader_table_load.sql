-- uses: valid_reader_rows
SELECT * EXCLUDE (file_id, block_no) FROM valid_reader_rows
