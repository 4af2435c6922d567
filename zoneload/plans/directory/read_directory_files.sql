-- uses: csv_records
WITH issues AS (
    SELECT file_id, any_value(list_transform(fields, lambda name: lower(trim(name)))) FILTER (record_no = 0) AS header
    FROM csv_records
    WHERE kind = 'issue'
    GROUP BY file_id
    HAVING NOT bool_or(is_open) AND max(len(fields)) = len(header)
       AND list_has_all(header, ['pincode', 'district', 'statename', 'latitude', 'longitude'])
)
SELECT file_id AS issue_id, record_no,
       cells[list_position(header, 'pincode')] AS pincode,
       cells[list_position(header, 'district')] AS district,
       cells[list_position(header, 'statename')] AS statename,
       cells[list_position(header, 'latitude')] AS latitude,
       cells[list_position(header, 'longitude')] AS longitude
FROM csv_records JOIN issues USING (file_id)
WHERE kind = 'issue' AND record_no > 0
