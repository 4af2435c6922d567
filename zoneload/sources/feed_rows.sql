-- The three bulk feeds as one table of raw cells.
SELECT 'enrolment' AS feed, row_id, source_file, received_at, txn_date, state, district, pincode,
       age_0_5 AS infant, age_5_17 AS child, age_18_greater AS adult
FROM enrolment_feed
UNION ALL
SELECT 'biometric', row_id, source_file, received_at, txn_date, state, district, pincode,
       NULL, bio_age_5_17, bio_age_17_
FROM biometric_feed
UNION ALL
SELECT 'demographics', row_id, source_file, received_at, txn_date, state, district, pincode,
       NULL, demo_age_5_17, demo_age_17_
FROM demographics_feed
