-- What append_deliveries returns, but for the row ids, which depend on the order of arrival.
-- uses: upload_rows
SELECT feed, file_name AS source_file, record_no, txn_date, state, district, pincode, infant, child, adult
FROM upload_rows
WHERE is_cleaned
