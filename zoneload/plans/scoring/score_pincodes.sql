-- uses: monthly_load
SELECT *, coalesce((EMA_i - avg(EMA_i) OVER ()) / nullif(stddev_pop(EMA_i) OVER (), 0), 0) AS z_score
FROM (SELECT pincode, sum(weighted_load) AS EMA_i FROM monthly_load GROUP BY pincode)
