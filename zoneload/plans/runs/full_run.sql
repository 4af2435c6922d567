-- uses: valid_records, counted_file_records, month_weights, severity_tiers, build_geo_master, offices_within_boundary
WITH monthly AS (
    SELECT pincode, "Month", sum(demand) / (3 + count(*) / 3) AS month_load
    FROM (FROM valid_records UNION ALL BY NAME FROM counted_file_records)
    GROUP BY ALL
), loads AS (
    SELECT pincode, sum(month_load * coalesce(weight, 1)) AS EMA_i
    FROM monthly LEFT JOIN month_weights ON "Month" IN (name, name[:3])
    GROUP BY pincode
), scores AS (
    SELECT *, coalesce((EMA_i - avg(EMA_i) OVER ()) / nullif(stddev_pop(EMA_i) OVER (), 0), 0) AS z_score FROM loads
)
SELECT pincode, district, statename AS state, EMA_i, z_score, severity,
       CASE WHEN max(z_score) OVER () > 0 THEN z_score / max(z_score) OVER () * 100 END AS Criticality_Index,
       row_number() OVER (ORDER BY z_score DESC, pincode) <= 200 AS in_priority_list,
       EXISTS (FROM offices_within_boundary o
               WHERE is_inside AND o.latitude = m.latitude AND o.longitude = m.longitude) AS on_map
FROM scores JOIN build_geo_master m USING (pincode) JOIN severity_tiers ON z_score >= from_z AND z_score < below_z
