-- uses: point_distances
SELECT pincode, z_score, count(*) - 1 AS neighbours, avg(other_z) FILTER (other_pincode <> pincode) AS neighbour_z,
       CASE WHEN neighbours = 0 THEN 'alone'
            WHEN z_score >= 1 AND neighbour_z >= 1 THEN 'hot_region'
            WHEN z_score >= 1 THEN 'hot_spot'
            WHEN neighbour_z >= 1 THEN 'cool_spot'
            ELSE 'calm' END AS pattern
FROM point_distances
WHERE distance_km <= 15
GROUP BY pincode, z_score
