-- uses: map_points
SELECT zoom, floor(2 ** zoom * (longitude + 180) / 360)::INT AS tile_x,
       floor(2 ** zoom * (1 - asinh(tan(radians(latitude))) / pi()) / 2)::INT AS tile_y,
       count(*) AS points, count(*) FILTER (z_score >= 3) AS underserved, max(z_score) AS z_max,
       first(pincode ORDER BY round(z_score, 9) DESC, pincode) AS worst_pincode
FROM (SELECT *, unnest(range(4, 11))::INT AS zoom FROM map_points WHERE abs(latitude) <= 85)
GROUP BY ALL
