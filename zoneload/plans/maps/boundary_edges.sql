WITH shapes AS (
    SELECT feature_no, feature_no = min(feature_no) OVER () AS is_boundary,
           if((geojson ->> '$.geometry.type') = 'Polygon',
              '[' || (geojson ->> '$.geometry.coordinates') || ']',
              geojson ->> '$.geometry.coordinates')::JSON::DOUBLE[][][][] AS polygons
    FROM boundary_features
), polygons AS (
    SELECT feature_no, is_boundary, generate_subscripts(polygons, 1) - 1 AS polygon_no, unnest(polygons) AS rings
    FROM shapes
), rings AS (
    SELECT * EXCLUDE (rings), generate_subscripts(rings, 1) - 1 AS ring_no, unnest(rings) AS ring FROM polygons
), vertices AS (
    SELECT * EXCLUDE (ring), generate_subscripts(ring, 1) - 1 AS edge_no, unnest(ring) AS vertex FROM rings
)
SELECT feature_no, polygon_no::INT AS polygon_no, ring_no::INT AS ring_no, edge_no::INT AS edge_no,
       vertex[1] AS x1, vertex[2] AS y1, lead(vertex[1]) OVER ring AS x2, lead(vertex[2]) OVER ring AS y2, is_boundary
FROM vertices
WINDOW ring AS (PARTITION BY feature_no, polygon_no, ring_no ORDER BY edge_no)
QUALIFY x2 IS NOT NULL
