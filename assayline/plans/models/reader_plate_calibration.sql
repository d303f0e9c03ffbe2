-- uses: plate_wells, reader_readings
WITH pairs AS (
    FROM (SELECT barcode, assay, avg(ln(ratio)) AS y FROM plate_wells WHERE ratio > 0 GROUP BY ALL)
    JOIN (SELECT barcode, avg(ln(ratio)) AS x FROM reader_readings WHERE ratio > 0 GROUP BY ALL) USING (barcode)
), lines AS (
    SELECT assay, count(*) AS pair_count, regr_slope(y, x) AS slope, regr_intercept(y, x) AS intercept,
        corr(x, y) ** 2 AS r_squared
    FROM pairs GROUP BY assay HAVING pair_count >= 3 AND min(x) < max(x) AND min(y) < max(y)
)
SELECT lines.*, sqrt(avg((y - intercept - slope * x) ** 2)) AS rmse FROM lines JOIN pairs USING (assay) GROUP BY ALL
