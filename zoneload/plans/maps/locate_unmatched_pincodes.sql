-- uses: map_points
WITH areas AS (
    SELECT pincode[:3] AS area, count(*) AS points, median(latitude) AS latitude, median(longitude) AS longitude
    FROM map_points
    GROUP BY area
), states AS (
    SELECT area, first(state ORDER BY points DESC, state) AS state
    FROM (SELECT pincode[:3] AS area, state, count(*) AS points FROM map_points WHERE state IS NOT NULL GROUP BY ALL)
    GROUP BY area
)
SELECT pincode, z_score, coalesce(points, 0) AS donors, latitude, longitude, state
FROM (SELECT *, pincode[:3] AS area FROM score_pincodes ANTI JOIN map_points USING (pincode))
LEFT JOIN areas USING (area)
LEFT JOIN states USING (area)
