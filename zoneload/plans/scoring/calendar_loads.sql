-- The unweighted load per pincode and calendar month.
-- uses: valid_records
SELECT pincode, month_start, sum(demand) / (3 + count(*) / 3) AS month_load FROM valid_records GROUP BY ALL
