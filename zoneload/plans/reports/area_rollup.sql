-- uses: matched_pincodes
WITH members AS (
    SELECT unnest(['district', 'state', 'nation']) AS area_level, unnest([state, state, '']) AS state,
           unnest([district, '', '']) AS district, pincode, EMA_i, z_score, Criticality_Index
    FROM matched_pincodes
)
SELECT area_level, state, district, count(*) AS pincodes, count(*) FILTER (z_score >= 2) AS high_impact,
       sum(EMA_i) AS total_ema, avg(Criticality_Index) AS avg_criticality,
       first(pincode ORDER BY round(EMA_i, 6) DESC, pincode) AS worst_pincode
FROM members
WHERE state IS NOT NULL AND district IS NOT NULL
GROUP BY ALL
