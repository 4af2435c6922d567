-- EMA_i from each year's records alone.
-- uses: calendar_loads, month_weights
SELECT year(month_start) AS "year", pincode, sum(month_load * weight) AS EMA_i
FROM calendar_loads JOIN month_weights ON number = month(month_start)
GROUP BY ALL
