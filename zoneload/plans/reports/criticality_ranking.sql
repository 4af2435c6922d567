-- uses: matched_pincodes
SELECT pincode, district, state, EMA_i, z_score, severity, Criticality_Index, row_number() OVER heaviest AS "position",
       CASE WHEN sum(EMA_i) OVER () > 0 THEN sum(EMA_i) OVER heaviest / sum(EMA_i) OVER () END AS cumulative_share
FROM matched_pincodes
WINDOW heaviest AS (ORDER BY round(EMA_i, 6) DESC, pincode)
