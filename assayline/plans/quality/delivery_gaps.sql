-- uses: watched_deliveries
WITH arrivals AS (
    SELECT folder_path, modified_at, arrived_at,
        lag(arrived_at) OVER (PARTITION BY folder_path ORDER BY arrived_at) AS previous,
        date_sub('second', previous, arrived_at) AS gap
    FROM watched_deliveries
)
SELECT folder_path, site_code, count(arrived_at) AS delivery_count,
    count(*) FILTER (arrived_at > modified_at + INTERVAL 24 HOURS) AS late_count,
    max(arrived_at) AS last_arrived_at, max(gap) AS longest_gap_seconds,
    first(previous ORDER BY gap DESC NULLS LAST, previous) AS gap_started_at
FROM drop_folders LEFT JOIN arrivals USING (folder_path)
GROUP BY folder_path, site_code
