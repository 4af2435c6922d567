-- The records of all uploads that have a header, with the standard cells picked out by name.
-- uses: parsed_uploads, csv_records
SELECT upload_id, feed, file_name, record_no, cells,
       is_csv AND is_current AND damage IS NULL AS is_cleaned,
       CASE WHEN is_open THEN 'open_quote'
            WHEN len(cells) > len(header) THEN 'surplus_fields'
            ELSE 'kept' END AS status,
       cells[date_at] AS txn_date,
       CASE WHEN date_at IS NULL THEN cells[list_position(header, 'Month')] END AS month_label,
       cells[list_position(header, 'state')] AS state,
       cells[list_position(header, 'district')] AS district,
       cells[list_position(header, 'pincode')] AS pincode,
       cells[list_position(header, count_columns[1])] AS infant,
       cells[list_position(header, count_columns[2])] AS child,
       cells[list_position(header, count_columns[3])] AS adult
FROM parsed_uploads JOIN csv_records ON kind = 'upload' AND file_id = upload_id
WHERE record_no > 0
