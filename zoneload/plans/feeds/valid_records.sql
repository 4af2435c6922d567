-- The bulk rows that count, with everything that later statements need of them.
-- uses: bulk_rows
SELECT feed, row_id, received_at, valid_pincode AS pincode, txn_day, "Month",
       date_trunc('month', txn_day)::DATE AS month_start, make_timestamp(epoch_us(received_at))::DATE AS received_day,
       clean_state AS state, clean_district AS district,
       counts[1] AS infant, counts[2] AS child, counts[3] AS adult, list_sum(counts) AS people, score,
       score * CASE feed WHEN 'enrolment' THEN 1 WHEN 'demographics' THEN 1.2 ELSE 1.5 END AS demand
FROM bulk_rows
WHERE reason IS NULL
