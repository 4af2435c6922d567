-- uses: offices_within_boundary
SELECT line_no,
       (SELECT min(sqrt((o.longitude - x1 - along * dx) ** 2 + (o.latitude - y1 - along * dy) ** 2))
        FROM (SELECT x1, y1, x2 - x1 AS dx, y2 - y1 AS dy,
                     least(greatest(((o.longitude - x1) * dx + (o.latitude - y1) * dy) / nullif(dx * dx + dy * dy, 0),
                                    0), 1) AS along
              FROM boundary_edges
              WHERE is_boundary)) AS distance_deg,
       EXISTS (FROM contained_positions c
               WHERE is_boundary AND c.latitude = o.longitude AND c.longitude = o.latitude) AS swap_fits
FROM offices_within_boundary o
WHERE NOT is_inside
