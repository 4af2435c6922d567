-- uses: map_points
SELECT floor(latitude)::INT AS cell_lat, floor(longitude)::INT AS cell_lon,
       count(*) AS points, sum(z_score) AS z_sum, max(z_score) AS z_max
FROM map_points
GROUP BY ALL
