-- uses: plate_results, reader_results, enrollment_records
-- One row per parsed value of the three feeds, nulls included.
SELECT 'plate' AS feed, file_id AS source_id, line_no AS item_no, column_name, raw_value
FROM plate_results UNPIVOT INCLUDE NULLS (raw_value FOR column_name IN (COLUMNS(* EXCLUDE (file_id, line_no))))
UNION ALL
SELECT 'reader', file_id, block_no, column_name, raw_value
FROM reader_results UNPIVOT INCLUDE NULLS (raw_value FOR column_name IN (COLUMNS(* EXCLUDE (file_id, block_no))))
UNION ALL
SELECT 'enrollment', doc_id, row_no, column_name, raw_value
FROM enrollment_records UNPIVOT INCLUDE NULLS (raw_value FOR column_name IN (COLUMNS(* EXCLUDE (doc_id, row_no))))
