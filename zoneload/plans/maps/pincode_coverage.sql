-- uses: map_points
WITH listed AS (
    SELECT pincode, count(*) AS lines FROM listed_offices WHERE pincode IS NOT NULL GROUP BY pincode
)
SELECT pincode,
       CASE WHEN z_score IS NULL THEN 'no_demand'
            WHEN lines IS NULL THEN 'unlisted'
            WHEN pincode NOT IN (SELECT pincode FROM build_geo_master) THEN 'no_position'
            WHEN latitude + longitude IS NULL THEN 'bad_position'
            WHEN pincode NOT IN (SELECT pincode FROM map_points) THEN 'outside'
            ELSE 'mapped' END AS status,
       coalesce(lines, 0) AS offices, z_score
FROM (FROM listed FULL JOIN score_pincodes USING (pincode)) LEFT JOIN build_geo_master USING (pincode)
