-- uses: calendar_loads, month_weights, severity_tiers
WITH loads AS (
    SELECT as_of::DATE AS as_of, pincode, sum(month_load * weight) AS EMA_i
    FROM generate_series(DATE '2024-01-01', DATE '2025-12-01', INTERVAL 1 MONTH) AS months(as_of)
    JOIN calendar_loads ON month_start <= as_of
    JOIN month_weights ON number = 12 - date_diff('month', month_start, as_of)
    GROUP BY ALL
), scores AS (
    SELECT *, coalesce((EMA_i - avg(EMA_i) OVER same) / nullif(stddev_pop(EMA_i) OVER same, 0), 0) AS z_score
    FROM loads
    WINDOW same AS (PARTITION BY as_of)
)
SELECT scores.*, severity FROM scores JOIN severity_tiers ON z_score >= from_z AND z_score < below_z
