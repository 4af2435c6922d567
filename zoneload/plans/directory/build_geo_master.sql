-- uses: listed_offices
SELECT pincode, district, statename, latitude, longitude
FROM listed_offices
WHERE fault IS NULL
QUALIFY row_number() OVER (PARTITION BY pincode ORDER BY line_no) = 1
