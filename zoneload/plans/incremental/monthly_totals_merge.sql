-- uses: valid_records
SELECT feed, pincode, "Month", sum(score) AS score, count(*) AS txn_count, max(received_at) AS last_received
FROM valid_records
GROUP BY ALL
