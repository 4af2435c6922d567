-- uses: valid_records, build_geo_master
WITH timely AS (
    SELECT date_trunc('week', txn_day)::DATE - unnest([0, 7, 14, 21]) AS window_start, pincode, people, demand
    FROM valid_records
    WHERE received_day - txn_day BETWEEN 0 AND 14
)
SELECT window_start, statename AS state, district, count(*) AS records, sum(people) AS people, sum(demand) AS demand
FROM timely JOIN build_geo_master USING (pincode)
WHERE statename IS NOT NULL AND district IS NOT NULL
GROUP BY ALL
