-- uses: score_pincodes, severity_tiers
WITH errors AS (
    SELECT pincode, sqrt(sum((Wt * (demand - raw_load_t / 3) / (3 + Nt / 3)) ** 2)) AS ema_error
    FROM valid_records JOIN monthly_load USING (pincode, "Month")
    GROUP BY pincode
), margins AS (
    SELECT *, coalesce(2 * ema_error / nullif(stddev_pop(EMA_i) OVER (), 0), 0) AS margin
    FROM score_pincodes JOIN errors USING (pincode)
)
SELECT pincode, EMA_i, ema_error, z_score, own.severity,
       low.severity AS severity_at_least, high.severity AS severity_at_most
FROM margins
JOIN severity_tiers own ON z_score >= own.from_z AND z_score < own.below_z
JOIN severity_tiers low ON z_score - margin >= low.from_z AND z_score - margin < low.below_z
JOIN severity_tiers high ON z_score + margin >= high.from_z AND z_score + margin < high.below_z
