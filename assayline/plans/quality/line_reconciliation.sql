-- uses: text_outcomes, text_lines, plate_tables
WITH classified AS (
    SELECT feed, file_id, CASE
            WHEN line_no IS NULL THEN NULL
            WHEN line_no < if(feed = 'plate', 23, 2) THEN 'skipped'
            WHEN blank THEN 'blank'
            WHEN if(feed = 'plate', line_no IN (heading_no, trailer_no), fields[1] IN ('P', 'C', 'L')) THEN 'filtered'
            WHEN reason IS NOT NULL THEN 'rejected'
            ELSE 'used'
        END AS class
    FROM text_outcomes LEFT JOIN text_lines USING (file_id) LEFT JOIN plate_tables USING (file_id)
    WHERE feed <> 'none'
)
SELECT feed, file_id, count(class) AS total_lines,
    count(*) FILTER (class = 'skipped') AS skipped_lines,
    count(*) FILTER (class = 'blank') AS blank_lines,
    count(*) FILTER (class = 'filtered') AS filtered_lines,
    count(*) FILTER (class = 'rejected') AS rejected_lines,
    count(*) FILTER (class = 'used') AS used_lines,
    used_lines // if(feed = 'plate', 1, 6) AS result_rows
FROM classified
GROUP BY feed, file_id
