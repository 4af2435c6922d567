-- uses: valid_records
SELECT pincode, month_start, sum(if(feed = 'enrolment', score, 0)) AS Et, sum(if(feed = 'biometric', score, 0)) AS Bt,
       sum(if(feed = 'demographics', score, 0)) AS Dt, count(*) AS Nt, sum(demand) / (3 + count(*) / 3) AS raw_load_t
FROM valid_records
GROUP BY ALL
