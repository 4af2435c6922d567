-- The distances between map points that are within a degree of latitude, which covers 100 km.
-- uses: map_points
SELECT a.pincode, a.z_score, b.pincode AS other_pincode, b.z_score AS other_z,
       2 * 6371 * asin(sqrt(
           sin(radians(b.latitude - a.latitude) / 2) ** 2
           + cos(radians(a.latitude)) * cos(radians(b.latitude)) * sin(radians(b.longitude - a.longitude) / 2) ** 2
       )) AS distance_km
FROM map_points a JOIN map_points b ON b.latitude BETWEEN a.latitude - 1 AND a.latitude + 1
