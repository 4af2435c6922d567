-- uses: matched_pincodes
WITH ranked AS (
    SELECT state, pincode, row_number() OVER (same ORDER BY round(EMA_i, 6) DESC, pincode)::INT AS state_position,
           district, z_score,
           coalesce((EMA_i - avg(EMA_i) OVER same) / nullif(stddev_pop(EMA_i) OVER same, 0), 0) AS state_z
    FROM matched_pincodes
    WHERE state IS NOT NULL
    WINDOW same AS (PARTITION BY state)
)
SELECT ranked.*, severity AS state_severity
FROM ranked JOIN severity_tiers ON round(state_z, 9) >= from_z AND round(state_z, 9) < below_z
WHERE state_position <= 20
