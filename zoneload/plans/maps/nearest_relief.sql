-- uses: point_distances
SELECT pincode,
       row_number() OVER (PARTITION BY pincode ORDER BY round(distance_km, 6), other_pincode)::INT AS "position",
       other_pincode AS relief_pincode, distance_km, other_z AS relief_z
FROM point_distances
WHERE z_score >= 2 AND other_z < 1 AND distance_km <= 100
QUALIFY "position" <= 3
