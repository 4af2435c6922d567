-- uses: score_backfill
WITH months AS (
    SELECT *, year(as_of) * 12 + month(as_of) - row_number() OVER (PARTITION BY pincode, severity ORDER BY as_of) AS run
    FROM score_backfill
)
SELECT pincode, min(as_of) AS valid_from, nullif((max(as_of) + INTERVAL 1 MONTH)::DATE, DATE '2026-01-01') AS valid_to,
       severity, count(*)::INT AS run_months, max(z_score) AS peak_z
FROM months
GROUP BY pincode, severity, run
