-- uses: valid_records, month_weights, score_pincodes
WITH once AS (
    SELECT feed, pincode, txn_day, infant, child, adult, demand, count(*) AS copies FROM valid_records GROUP BY ALL
), monthly AS (
    SELECT pincode, month(txn_day) AS number, sum(copies) AS sent, count(*) AS n, sum(demand) AS total
    FROM once
    GROUP BY ALL
), loads AS (
    SELECT pincode, sum(sent)::BIGINT AS records, sum(sent - n)::BIGINT AS repeats,
           sum(weight * total / (3 + n / 3)) AS dedup_ema
    FROM monthly JOIN month_weights USING (number)
    GROUP BY pincode
)
SELECT pincode, records, repeats, z_score, dedup_ema,
       coalesce((dedup_ema - avg(dedup_ema) OVER ()) / nullif(stddev_pop(dedup_ema) OVER (), 0), 0) AS dedup_z,
       least(greatest(floor(z_score), 0), 3) <> least(greatest(floor(dedup_z), 0), 3) AS tier_changed
FROM loads JOIN score_pincodes USING (pincode)
