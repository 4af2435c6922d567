-- uses: contained_positions
SELECT line_no, latitude, longitude, feature_no IS NOT NULL OR NOT EXISTS (FROM boundary_features) AS is_inside
FROM listed_offices LEFT JOIN (FROM contained_positions WHERE is_boundary) USING (latitude, longitude)
WHERE latitude IS NOT NULL AND longitude IS NOT NULL
