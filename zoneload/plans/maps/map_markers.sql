-- uses: map_points
WITH titled AS (
    SELECT * REPLACE (array_to_string(list_transform(
        regexp_extract_all(district, '\pL+|\PL+'), lambda word: upper(word[1]) || lower(word[2:])), '') AS district)
    FROM map_points
)
SELECT pincode, latitude, longitude, EMA_i, z_score, district, radius, opacity, color, label,
       concat_ws(chr(10), district, label, 'PIN: ' || pincode) AS popup
FROM titled JOIN severity_tiers USING (tier_no)
