-- uses: typed_offices
SELECT pincode, district, statename, latitude, longitude,
       CASE WHEN issue_id IS NULL THEN 'base'
            WHEN bool_or(issue_id IS NULL) OVER (PARTITION BY pincode) THEN 'updated'
            ELSE 'inserted' END AS origin,
       issue_id
FROM typed_offices LEFT JOIN directory_files USING (issue_id)
WHERE fault IS NULL
QUALIFY row_number() OVER (PARTITION BY pincode ORDER BY issued_at DESC NULLS LAST, issue_id DESC, line_no) = 1
