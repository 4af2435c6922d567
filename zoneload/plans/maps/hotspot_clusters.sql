-- uses: point_distances
WITH RECURSIVE links AS (
    SELECT pincode, other_pincode FROM point_distances WHERE z_score >= 1 AND other_z >= 1 AND distance_km <= 20
), reached AS (
    SELECT pincode, other_pincode AS target FROM links
    UNION
    SELECT reached.pincode, links.other_pincode FROM reached JOIN links ON links.pincode = reached.target
)
SELECT pincode, cluster_id, count(*) OVER same AS cluster_size, sum(EMA_i) OVER same AS cluster_ema
FROM (SELECT pincode, min(target) AS cluster_id FROM reached GROUP BY pincode) JOIN map_points USING (pincode)
WINDOW same AS (PARTITION BY cluster_id)
