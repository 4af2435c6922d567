-- uses: parsed_uploads
WITH contents AS (
    SELECT feed, file_name, upload_id, uploaded_at, header, records, list(line ORDER BY record_no) AS lines
    FROM parsed_uploads JOIN csv_records ON kind = 'upload' AND file_id = upload_id AND record_no > 0
    WHERE is_csv AND is_current AND damage IS NULL
    GROUP BY ALL
)
SELECT feed, file_name, upload_id,
       first_value(file_name) OVER (PARTITION BY feed, header, lines ORDER BY uploaded_at, upload_id) AS copy_of,
       records
FROM contents
QUALIFY copy_of <> file_name
