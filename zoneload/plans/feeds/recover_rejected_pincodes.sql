-- uses: bulk_rows, build_geo_master
WITH mistyped AS (
    SELECT feed, row_id, regexp_replace(regexp_replace(pincode, '\.0$', ''), '[^0-9]', '', 'g') AS digits,
           clean_district AS district, score AS lost_score
    FROM bulk_rows
    WHERE reason = 'bad_pincode' AND txn_day IS NOT NULL
), titled AS (
    SELECT pincode, array_to_string(list_transform(
        regexp_extract_all(regexp_replace(district, '^[\t-\r\x85\pZ]+|[\t-\r\x85\pZ]+$', '', 'g'), '\pL+|\PL+'),
        lambda word: upper(word[1]) || lower(word[2:])), '') AS name
    FROM build_geo_master
    WHERE length(pincode) = 6
), listed AS (
    SELECT pincode, CASE name WHEN 'Namakkal *' THEN 'Namakkal' WHEN 'Tuticorin' THEN 'Thoothukkudi'
                              WHEN 'Kancheepuram' THEN 'Kanchipuram' WHEN 'Viluppuram' THEN 'Villupuram'
                              WHEN 'Thiruvallur' THEN 'Tiruvallur' WHEN 'The Nilgiris' THEN 'Nilgiris'
                              ELSE name END AS district
    FROM titled
), nearest AS (
    SELECT feed, row_id, pincode
    FROM mistyped JOIN listed USING (district)
    WHERE levenshtein(digits, pincode) <= 1
    QUALIFY rank() OVER (PARTITION BY feed, row_id ORDER BY levenshtein(digits, pincode)) = 1
)
SELECT feed, row_id, digits, count(pincode) AS candidates,
       CASE WHEN count(pincode) = 1 THEN min(pincode) END AS recovered_pincode, lost_score
FROM mistyped LEFT JOIN nearest USING (feed, row_id)
GROUP BY feed, row_id, digits, lost_score
