-- uses: matched_pincodes, contained_positions
SELECT feature_no, zone_name, count(pincode) AS pincodes, count(*) FILTER (z_score >= 2) AS high_impact,
       coalesce(sum(EMA_i), 0) AS total_ema, avg(z_score) AS mean_z
FROM (SELECT feature_no, geojson ->> '$.properties.name' AS zone_name FROM boundary_features)
LEFT JOIN (FROM contained_positions JOIN matched_pincodes USING (latitude, longitude)) USING (feature_no)
WHERE feature_no > (SELECT min(feature_no) FROM boundary_features)
GROUP BY ALL
