-- uses: valid_records, monthly_load, score_pincodes
WITH services AS (
    SELECT pincode, EMA_i,
           unnest(['enrolment', 'enrolment', 'enrolment',
                   'biometric', 'biometric', 'demographics', 'demographics']) AS feed,
           unnest(['infant', 'child', 'adult', 'child', 'adult', 'child', 'adult']) AS bucket,
           unnest([1.5, 1.2, 1.0, 1.5 * 1.5, 1.5 * 1.2, 1.2 * 1.5, 1.2 * 1.2]) AS effort
    FROM score_pincodes
), served AS (
    SELECT pincode, feed, bucket, sum(heads) AS heads, sum(heads * Wt / (3 + Nt / 3)) AS damped
    FROM (FROM valid_records UNPIVOT (heads FOR bucket IN (infant, child, adult)))
    JOIN monthly_load USING (pincode, "Month")
    GROUP BY ALL
)
SELECT pincode, feed, bucket, coalesce(heads, 0) AS people, coalesce(damped * effort, 0) AS contribution,
       contribution / nullif(EMA_i, 0) AS share
FROM services LEFT JOIN served USING (pincode, feed, bucket)
