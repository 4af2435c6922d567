-- uses: valid_records
SELECT pincode, month_start,
       count(*) FILTER (NOT is_late) AS on_time_records, count(*) FILTER (is_late) AS late_records,
       sum(if(is_late, 0, demand)) / (3 + on_time_records / 3) AS closing_load,
       sum(demand) / (3 + count(*) / 3) AS final_load
FROM (SELECT *, received_day >= month_start + INTERVAL 1 MONTH + INTERVAL 7 DAYS AS is_late FROM valid_records)
GROUP BY pincode, month_start
HAVING late_records > 0
