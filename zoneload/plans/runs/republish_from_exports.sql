-- uses: score_pincodes, build_geo_master, geo_master_upsert, boundary_edges
WITH placed AS (
    SELECT *, row_number() OVER (PARTITION BY is_new ORDER BY z_score DESC, pincode) <= 200 AS listed
    FROM (SELECT false AS is_new, * FROM build_geo_master UNION ALL BY NAME SELECT true AS is_new, * FROM geo_master_upsert)
    JOIN score_pincodes USING (pincode)
), level_edges AS (
    SELECT *, CASE WHEN y = y2 THEN x2 ELSE x1 + (y - y1) / (y2 - y1) * (x2 - x1) END AS edge_x
    FROM (SELECT DISTINCT longitude AS x, latitude AS y FROM placed)
    JOIN (FROM boundary_edges WHERE is_boundary) ON y >= least(y1, y2) AND y <= greatest(y1, y2)
), inside AS (
    SELECT x, y FROM level_edges GROUP BY ALL
    HAVING count(*) FILTER (y < greatest(y1, y2) AND x < edge_x) % 2 = 1
       AND NOT bool_or(x = edge_x OR y1 = y2 AND x BETWEEN least(x1, x2) AND greatest(x1, x2))
), published AS (
    SELECT placed.*, x IS NOT NULL AS mapped FROM placed LEFT JOIN inside ON x = longitude AND y = latitude
)
SELECT pincode,
       CASE WHEN o.is_new IS NULL THEN 'added'
            WHEN n.latitude IS DISTINCT FROM o.latitude OR n.longitude IS DISTINCT FROM o.longitude THEN 'moved'
            WHEN n.district IS DISTINCT FROM o.district OR n.statename IS DISTINCT FROM o.statename THEN 'renamed'
            WHEN n.listed <> o.listed THEN 'displaced' END AS change,
       n.district, n.statename AS state, n.z_score, coalesce(o.mapped, false) AS was_on_map, n.mapped AS on_map,
       coalesce(o.listed, false) AS was_in_priority_list, n.listed AS in_priority_list
FROM (FROM published WHERE is_new) n LEFT JOIN (FROM published WHERE NOT is_new) o USING (pincode)
WHERE change IS NOT NULL
