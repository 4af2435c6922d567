-- uses: matched_pincodes
SELECT district AS District, state AS State,
       row_number() OVER (ORDER BY sum(EMA_i) DESC, district, state)::INT AS "position",
       sum(EMA_i) AS Cumulative_EMA_Gap, avg(Criticality_Index) AS Avg_Criticality, count(*) AS Critical_Pincodes_Count
FROM matched_pincodes
WHERE district IS NOT NULL AND state IS NOT NULL
GROUP BY district, state
QUALIFY "position" <= 15
