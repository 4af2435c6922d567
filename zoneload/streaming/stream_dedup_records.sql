-- uses: valid_records
SELECT DISTINCT feed, pincode, txn_day, infant, child, adult, score FROM valid_records
