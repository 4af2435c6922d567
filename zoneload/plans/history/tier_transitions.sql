-- uses: score_backfill
WITH month_before AS (
    SELECT (as_of + INTERVAL 1 MONTH)::DATE AS as_of, pincode, severity FROM score_backfill
), moves AS (
    SELECT as_of, coalesce(a.severity, 'Unscored') AS from_tier, coalesce(b.severity, 'Unscored') AS to_tier,
           count(*) AS pincodes
    FROM month_before a FULL JOIN score_backfill b USING (as_of, pincode)
    WHERE as_of BETWEEN DATE '2024-02-01' AND DATE '2025-12-01'
    GROUP BY ALL
)
SELECT *, pincodes / sum(pincodes) OVER (PARTITION BY as_of, from_tier) AS share FROM moves
