-- uses: bulk_rows
SELECT feed, row_id, "Month", clean_state AS state, clean_district AS district, pincode FROM bulk_rows
