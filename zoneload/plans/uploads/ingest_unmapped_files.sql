-- uses: detect_pincode_columns, typed_rows
WITH detected AS (
    SELECT feed, file_name, "position", column_name
    FROM detect_pincode_columns
    QUALIFY is_pincode
        AND NOT bool_or(column_name = 'pincode') OVER (PARTITION BY feed, file_name)
        AND row_number() OVER (PARTITION BY feed, file_name ORDER BY matches DESC, "position") = 1
), keyed AS (
    SELECT feed, file_name, regexp_extract(cells["position"], '\d{6}') AS pincode, "Month", column_name, score
    FROM typed_rows JOIN detected USING (feed, file_name)
    WHERE is_cleaned
)
SELECT feed, file_name, pincode, "Month", column_name, count(*) AS txn_count, sum(score) AS score
FROM keyed
WHERE pincode <> '' AND "Month" IS NOT NULL
GROUP BY ALL
