-- uses: monthly_load, severity_tiers
WITH loads AS (
    SELECT pincode, sum(weighted_load) AS base, sum(Wt * (Et + Bt + Dt) / (3 + Nt / 3)) AS equal_feeds,
           sum(raw_load_t) AS flat_months, sum(Wt * (Et + 1.2 * Dt + 1.5 * Bt) / 3) AS undamped
    FROM monthly_load
    GROUP BY pincode
), scores AS (
    SELECT *, coalesce((EMA_i - avg(EMA_i) OVER same) / nullif(stddev_pop(EMA_i) OVER same, 0), 0) AS z_score
    FROM loads UNPIVOT (EMA_i FOR scenario IN (base, equal_feeds, flat_months, undamped))
    WINDOW same AS (PARTITION BY scenario)
)
SELECT scenario, pincode, EMA_i, z_score, severity,
       severity <> max(severity) FILTER (scenario = 'base') OVER (PARTITION BY pincode) AS tier_changed
FROM scores JOIN severity_tiers ON z_score >= from_z AND z_score < below_z
