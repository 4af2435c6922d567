-- uses: matched_pincodes
SELECT severity, tier_no AS "position", count(*) AS pincodes FROM matched_pincodes GROUP BY ALL
