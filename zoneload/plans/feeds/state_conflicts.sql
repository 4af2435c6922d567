-- uses: valid_records, build_geo_master
WITH majority AS (
    SELECT pincode, lower(state) AS feed_state, count(*) AS records,
           count(*) / sum(count(*)) OVER (PARTITION BY pincode) AS share
    FROM valid_records
    WHERE state IS NOT NULL
    GROUP BY pincode, lower(state)
    QUALIFY row_number() OVER (PARTITION BY pincode ORDER BY count(*) DESC, lower(state)) = 1
)
SELECT pincode, feed_state, lower(statename) AS directory_state, records, share
FROM majority JOIN build_geo_master USING (pincode)
WHERE feed_state <> lower(statename)
