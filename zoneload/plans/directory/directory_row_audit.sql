-- uses: listed_offices
WITH kept AS (
    SELECT pincode, min(line_no) AS kept_line_no FROM listed_offices WHERE fault IS NULL GROUP BY pincode
)
SELECT line_no, pincode, coalesce(fault, if(line_no = kept_line_no, 'kept', 'later_office')) AS fate, kept_line_no
FROM listed_offices LEFT JOIN kept USING (pincode)
