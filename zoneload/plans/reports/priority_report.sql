-- uses: matched_pincodes
SELECT pincode, district, state, severity, round_even(Criticality_Index * 100, 0) / 100 AS Criticality_Index
FROM matched_pincodes
ORDER BY z_score DESC, pincode
LIMIT 200
