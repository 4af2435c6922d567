-- uses: bulk_rows
SELECT feed, row_id, source_file, txn_date, pincode, reason, score AS lost_score FROM bulk_rows WHERE reason IS NOT NULL
