-- Each upload once, with its header, its damage and the place of its date column.
-- uses: csv_records
WITH uploads AS (
    SELECT DISTINCT upload_id, feed, file_name, uploaded_at FROM feed_files
), shapes AS (
    SELECT file_id AS upload_id, any_value(fields) FILTER (record_no = 0 AND NOT is_open) AS header,
           count(*) - 1 AS records, bool_or(is_open) AS is_open, max(len(fields)) AS widest
    FROM csv_records
    WHERE kind = 'upload'
    GROUP BY file_id
)
SELECT uploads.*, header, records, file_name LIKE '%.csv' AS is_csv,
       row_number() OVER (PARTITION BY feed, file_name ORDER BY uploaded_at DESC, upload_id DESC) = 1 AS is_current,
       CASE WHEN records IS NULL THEN 'empty'
            WHEN is_open THEN 'open_quote'
            WHEN widest > len(header) THEN 'surplus_fields' END AS damage,
       list_position(list_transform(header, lambda name: name ILIKE '%date%'), true) AS date_at,
       CASE feed WHEN 'enrolment' THEN ['age_0_5', 'age_5_17', 'age_18_greater']
                 WHEN 'biometric' THEN [NULL, 'bio_age_5_17', 'bio_age_17_']
                 ELSE [NULL, 'demo_age_5_17', 'demo_age_17_'] END AS count_columns
FROM uploads LEFT JOIN shapes USING (upload_id)
