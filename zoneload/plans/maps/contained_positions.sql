-- Which features hold each office position, as given and swapped, by counting the edges to the east of it.
-- uses: listed_offices, boundary_edges
WITH positions AS (
    SELECT longitude AS x, latitude AS y FROM listed_offices UNION SELECT latitude, longitude FROM listed_offices
), level_edges AS (
    SELECT *, CASE WHEN y = y2 THEN x2 ELSE x1 + (y - y1) / (y2 - y1) * (x2 - x1) END AS edge_x
    FROM positions JOIN boundary_edges ON y >= least(y1, y2) AND y <= greatest(y1, y2)
)
SELECT y AS latitude, x AS longitude, feature_no, is_boundary
FROM level_edges
GROUP BY ALL
HAVING count(*) FILTER (y < greatest(y1, y2) AND x < edge_x) % 2 = 1
   AND NOT bool_or(x = edge_x OR y1 = y2 AND x BETWEEN least(x1, x2) AND greatest(x1, x2))
