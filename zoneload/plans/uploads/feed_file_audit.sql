-- uses: parsed_uploads, counted_file_records
WITH judged AS (
    SELECT *, count(*) OVER (PARTITION BY feed, file_name) AS versions,
           CASE WHEN NOT is_csv THEN 'not_csv'
                WHEN damage IS NOT NULL THEN damage
                WHEN NOT list_contains(header, 'pincode') THEN 'no_pincode'
                WHEN date_at IS NULL AND NOT list_contains(header, 'Month') THEN 'no_month'
                ELSE 'ok' END AS status
    FROM parsed_uploads
)
SELECT feed, file_name, upload_id, versions, status,
       CASE WHEN status NOT IN ('not_csv', 'empty', 'open_quote') THEN records END AS records,
       (SELECT count(*) FROM counted_file_records c WHERE c.upload_id = judged.upload_id) AS scored_records
FROM judged
WHERE is_current
