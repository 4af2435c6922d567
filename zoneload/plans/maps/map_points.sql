-- The matched pincodes inside the boundary.
-- uses: matched_pincodes, offices_within_boundary
SELECT * FROM matched_pincodes SEMI JOIN (FROM offices_within_boundary WHERE is_inside) USING (latitude, longitude)
