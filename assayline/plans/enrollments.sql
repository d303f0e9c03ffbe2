-- The rows of the enrollment history that have a barcode.
SELECT upper(trim(sample_id, ' ')) AS barcode, * FROM enrollment_history WHERE regexp_full_match(barcode, 'S\d{9}')
