-- uses: valid_records
SELECT coalesce(state, '') AS state, coalesce(district, '') AS district, month_start, count(*) AS records,
       sum(if(feed = 'enrolment', infant, 0)) AS age_0_5,
       sum(if(feed = 'enrolment', child, 0)) AS age_5_17,
       sum(if(feed = 'enrolment', adult, 0)) AS age_18_greater,
       sum(if(feed = 'biometric', child, 0)) AS bio_age_5_17,
       sum(if(feed = 'biometric', adult, 0)) AS bio_age_17_,
       sum(if(feed = 'demographics', child, 0)) AS demo_age_5_17,
       sum(if(feed = 'demographics', adult, 0)) AS demo_age_17_
FROM valid_records
GROUP BY ALL
