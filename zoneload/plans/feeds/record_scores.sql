-- uses: valid_records
SELECT feed, row_id, pincode, txn_day, infant, child, adult, people, score FROM valid_records
