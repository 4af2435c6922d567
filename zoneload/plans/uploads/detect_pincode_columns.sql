-- uses: parsed_uploads, upload_rows
WITH header_columns AS (
    SELECT upload_id, generate_subscripts(header, 1)::INT AS "position", unnest(header) AS column_name
    FROM parsed_uploads
)
SELECT feed, file_name, "position", column_name,
       count(*) FILTER (regexp_matches(cells["position"], '\d{6}')) AS matches,
       matches / count(*) AS density, matches * 10 > count(*) AS is_pincode
FROM upload_rows JOIN header_columns USING (upload_id)
WHERE is_cleaned
GROUP BY feed, file_name, "position", column_name
