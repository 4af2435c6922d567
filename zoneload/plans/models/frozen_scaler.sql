-- uses: yearly_loads, severity_tiers
WITH scored AS (
    SELECT pincode, EMA_i,
           avg(EMA_i) FILTER ("year" = 2024) OVER () AS fit_mean,
           stddev_pop(EMA_i) FILTER ("year" = 2024) OVER () AS fit_sd,
           (EMA_i - fit_mean) / if(fit_sd <= 1e-12 * abs(fit_mean), 1, fit_sd) AS z_score
    FROM yearly_loads
    QUALIFY "year" = 2025
)
SELECT scored.*, severity FROM scored LEFT JOIN severity_tiers ON z_score >= from_z AND z_score < below_z
