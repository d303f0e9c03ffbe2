-- uses: enrollment_loads
SELECT * FROM enrollment_loads QUALIFY dateinsert = max(dateinsert) OVER (PARTITION BY barcode)
