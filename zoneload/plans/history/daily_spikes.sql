-- uses: valid_records
SELECT pincode, txn_day, people, (count(*) OVER baseline)::INT AS baseline_days,
       avg(people) OVER baseline AS baseline_mean,
       (people - baseline_mean) / greatest(stddev_pop(people) OVER baseline, 1) AS spike_z
FROM (SELECT pincode, txn_day, sum(people) AS people FROM valid_records GROUP BY ALL)
WINDOW baseline AS (
    PARTITION BY pincode ORDER BY txn_day RANGE BETWEEN INTERVAL 28 DAYS PRECEDING AND INTERVAL 1 DAY PRECEDING
)
QUALIFY baseline_days >= 5 AND round(spike_z, 6) >= 3
