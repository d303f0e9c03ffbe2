-- uses: plate_results, rejected_values
SELECT * REPLACE (try_strptime(run_date, '%m/%d/%Y')::DATE AS run_date), DATE '2025-02-03' AS dateinsert
FROM plate_results ANTI JOIN rejected_values ON feed = 'plate' AND source_id = file_id AND item_no = line_no
