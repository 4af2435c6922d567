-- uses: score_pincodes, severity_tiers
WITH centred AS (
    SELECT pincode, EMA_i, median(EMA_i) OVER () AS median_ema FROM score_pincodes
), scaled AS (
    SELECT *, median(abs(EMA_i - median_ema)) OVER () AS mad, (EMA_i - median_ema) / nullif(1.4826 * mad, 0) AS robust_z
    FROM centred
)
SELECT scaled.*, severity AS robust_severity
FROM scaled LEFT JOIN severity_tiers ON robust_z >= from_z AND robust_z < below_z
