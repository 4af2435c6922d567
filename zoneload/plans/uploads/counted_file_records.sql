-- The uploaded records that are scored.
-- uses: typed_rows
SELECT upload_id, valid_pincode AS pincode, "Month",
       score * CASE feed WHEN 'enrolment' THEN 1 WHEN 'demographics' THEN 1.2 ELSE 1.5 END AS demand
FROM typed_rows
WHERE is_cleaned AND valid_pincode IS NOT NULL AND "Month" IS NOT NULL
