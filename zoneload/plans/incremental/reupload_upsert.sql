-- uses: typed_rows
WITH scores AS (
    SELECT upload_id, sum(score) AS counted
    FROM typed_rows
    WHERE valid_pincode IS NOT NULL AND "Month" IS NOT NULL
    GROUP BY upload_id
)
SELECT feed, file_name, upload_id, records, coalesce(counted, 0) AS score, NOT is_current AS stale
FROM parsed_uploads LEFT JOIN scores USING (upload_id)
WHERE is_csv AND damage IS NULL
QUALIFY row_number() OVER (PARTITION BY feed, file_name ORDER BY uploaded_at DESC, upload_id DESC) = 1
