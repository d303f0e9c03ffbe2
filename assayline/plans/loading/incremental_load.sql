-- uses: counted_deliveries
SELECT file_id, file_path, if(arrived_at < TIMESTAMP '2024-11-01', 1, 2) AS run_no, plate_rows, reader_rows
FROM counted_deliveries
ANTI JOIN (FROM load_manifest WHERE load_status = 'archived') USING (file_path, size_bytes, modified_at)
QUALIFY row_number() OVER (PARTITION BY file_path, size_bytes, modified_at ORDER BY run_no, file_id) = 1
