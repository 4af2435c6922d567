-- uses: valid_records
SELECT pincode, txn_day + 1 AS gap_start,
       lead(txn_day, 1, DATE '2026-01-01') OVER (PARTITION BY pincode ORDER BY txn_day) - 1 AS gap_end,
       (gap_end - txn_day)::INT AS gap_days, gap_end = DATE '2025-12-31' AS still_silent
FROM (SELECT DISTINCT pincode, txn_day FROM valid_records WHERE year(txn_day) IN (2024, 2025))
QUALIFY gap_days >= 30
