-- uses: calendar_loads
SELECT pincode, count(*)::INT AS active_months, avg(month_load) AS mean_load,
       CASE WHEN count(*) >= 6 THEN covar_pop(month_load, number) / var_pop(number) END AS slope,
       mean_load + slope * (24 - avg(number)) AS next_load
FROM (SELECT *, date_diff('month', DATE '2024-01-01', month_start) AS number FROM calendar_loads)
WHERE number BETWEEN 0 AND 23
GROUP BY pincode
