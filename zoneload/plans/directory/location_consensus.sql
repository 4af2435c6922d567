-- uses: listed_offices, build_geo_master
WITH medians AS (
    SELECT pincode, count(*) AS usable, median(latitude) AS median_latitude, median(longitude) AS median_longitude
    FROM listed_offices
    WHERE fault IS NULL AND abs(latitude) <= 90 AND abs(longitude) <= 180
    GROUP BY pincode
)
SELECT pincode, coalesce(usable, 0) AS offices, median_latitude, median_longitude,
       CASE WHEN abs(latitude) <= 90 AND abs(longitude) <= 180 THEN 2 * 6371 * asin(sqrt(
           sin(radians(median_latitude - latitude) / 2) ** 2
           + cos(radians(latitude)) * cos(radians(median_latitude))
           * sin(radians(median_longitude - longitude) / 2) ** 2
       )) END AS offset_km,
       coalesce(offset_km > 25, true) AS suspect
FROM build_geo_master LEFT JOIN medians USING (pincode)
