-- The scored pincodes that the geo master holds, with tier and unrounded index.
-- uses: score_pincodes, build_geo_master, severity_tiers
SELECT pincode, district, statename AS state, latitude, longitude, EMA_i, z_score, tier_no, severity,
       CASE WHEN max(z_score) OVER () > 0 THEN z_score / max(z_score) OVER () * 100 END AS Criticality_Index
FROM score_pincodes
JOIN build_geo_master USING (pincode)
JOIN severity_tiers ON z_score >= from_z AND z_score < below_z
