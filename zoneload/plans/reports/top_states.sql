-- uses: matched_pincodes
SELECT state, row_number() OVER (ORDER BY count(*) DESC, state)::INT AS "position", count(*) AS pincodes
FROM matched_pincodes
WHERE z_score >= 2 AND state IS NOT NULL
GROUP BY state
QUALIFY "position" <= 10
