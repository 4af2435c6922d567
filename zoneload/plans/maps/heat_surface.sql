-- uses: map_points
WITH node_rows AS (
    SELECT *, (latitude * 4)::INT + unnest(range(-3, 4))::INT AS node_y FROM map_points
), nodes AS (
    SELECT *, (longitude * 4)::INT + unnest(range(-3, 4))::INT AS node_x FROM node_rows
), weighted AS (
    SELECT *, sqrt((node_y / 4 - latitude) ** 2 + (node_x / 4 - longitude) ** 2) AS d,
           (1 - (d / 0.5) ** 2) ** 2 AS weight
    FROM nodes
)
SELECT node_y, node_x, sum(weight) AS density, sum(weight * z_score) AS heat
FROM weighted
WHERE d < 0.5
GROUP BY ALL
HAVING round(density, 9) >= 0.01
