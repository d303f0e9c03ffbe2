-- uses: plate_wells, enrollments
WITH pairs AS (
    SELECT assay, strftime(min(collect_date), '%Y-%m') AS collect_month,
        (min(run_date) - min(collect_date))::INT AS days
    FROM plate_wells JOIN enrollments USING (barcode)
    WHERE assay IS NOT NULL
    GROUP BY barcode, assay
), months AS (
    SELECT assay, collect_month, count(*) FILTER (days >= 0) AS n, count(*) - n AS negative_count,
        list(days ORDER BY days) FILTER (days >= 0) AS ranked
    FROM pairs WHERE days IS NOT NULL GROUP BY assay, collect_month
)
SELECT assay, collect_month, n AS sample_count, negative_count, list_avg(ranked) AS mean_days,
    ranked[(n + 1) // 2] AS median_days, ranked[(9 * n + 9) // 10] AS p90_days, ranked[n] AS max_days
FROM months
