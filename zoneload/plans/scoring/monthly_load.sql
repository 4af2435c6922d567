-- uses: valid_records, month_weights
SELECT pincode, "Month",
       sum(if(feed = 'enrolment', score, 0)) AS Et, count(*) FILTER (feed = 'enrolment') AS Count_E,
       sum(if(feed = 'biometric', score, 0)) AS Bt, count(*) FILTER (feed = 'biometric') AS Count_B,
       sum(if(feed = 'demographics', score, 0)) AS Dt, count(*) FILTER (feed = 'demographics') AS Count_D,
       count(*) AS Nt, (Et + 1.2 * Dt + 1.5 * Bt) / (3 + Nt / 3) AS raw_load_t,
       weight AS Wt, raw_load_t * weight AS weighted_load
FROM valid_records JOIN month_weights ON name = "Month"
GROUP BY pincode, "Month", weight
