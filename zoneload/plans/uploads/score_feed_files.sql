-- uses: counted_file_records, month_weights
WITH monthly AS (
    SELECT pincode, "Month", count(*) AS n, sum(demand) / (3 + count(*) / 3) AS month_load
    FROM counted_file_records
    GROUP BY ALL
), loads AS (
    SELECT pincode, sum(n)::BIGINT AS records, sum(month_load * coalesce(weight, 1)) AS EMA_i
    FROM monthly LEFT JOIN month_weights ON "Month" IN (name, name[:3])
    GROUP BY pincode
)
SELECT *, coalesce((EMA_i - avg(EMA_i) OVER ()) / nullif(stddev_pop(EMA_i) OVER (), 0), 0) AS z_score FROM loads
