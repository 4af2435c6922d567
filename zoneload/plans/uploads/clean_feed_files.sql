-- uses: typed_rows
SELECT feed, file_name, "Month", clean_state AS state, clean_district AS district, pincode, infant, child, adult
FROM typed_rows
WHERE is_cleaned
