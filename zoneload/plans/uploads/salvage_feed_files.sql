-- uses: parsed_uploads, typed_rows
SELECT feed, file_name, record_no, status,
       if(status = 'kept', "Month", NULL) AS "Month", if(status = 'kept', clean_state, NULL) AS state,
       if(status = 'kept', clean_district, NULL) AS district, if(status = 'kept', pincode, NULL) AS pincode,
       if(status = 'kept', score, NULL) AS score
FROM typed_rows
WHERE upload_id IN (SELECT upload_id FROM parsed_uploads WHERE is_csv AND is_current AND damage IS NOT NULL)
