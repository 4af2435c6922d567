-- uses: valid_records
WITH running AS (
    SELECT pincode, month_start, received_at AS alerted_at, count(*) OVER so_far AS records,
           sum(demand) OVER so_far / (3 + records / 3) AS running_load
    FROM valid_records
    WINDOW so_far AS (PARTITION BY pincode, month_start ORDER BY received_at RANGE UNBOUNDED PRECEDING)
)
SELECT * FROM running
WHERE round(running_load, 6) >= 300
QUALIFY row_number() OVER (PARTITION BY pincode, month_start ORDER BY alerted_at) = 1
