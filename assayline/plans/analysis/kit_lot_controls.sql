-- uses: plate_results, report_preamble_pivot
SELECT kit_lot, upper(trim(patient_id, ' ')) AS control, count(*) AS well_count,
    count(DISTINCT file_id) AS report_count, avg(od::DOUBLE) AS mean_od, stddev_samp(od::DOUBLE) AS sd_od,
    count(DISTINCT file_id) FILTER (
        try_strptime(regexp_extract(plate_results.run_date, '^\d{1,2}/\d{1,2}/\d{4}$'), '%m/%d/%Y')
        > try_strptime(regexp_extract(kit_expiry, '^\d{1,2}/\d{1,2}/\d{4}$'), '%m/%d/%Y')
    ) AS expired_reports
FROM plate_results JOIN report_preamble_pivot USING (file_id)
WHERE control IN ('NC', 'PC') AND regexp_full_match(od, '-?\d{1,9}(\.\d{1,9})?') AND kit_lot IS NOT NULL
GROUP BY kit_lot, control
