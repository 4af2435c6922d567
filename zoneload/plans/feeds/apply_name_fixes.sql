-- uses: valid_records, month_weights, district_alias_candidates
WITH titled AS (
    SELECT district, nullif(array_to_string(list_transform(
        regexp_extract_all(regexp_replace(suggestion, '^[\t-\r\x85\pZ]+|[\t-\r\x85\pZ]+$', '', 'g'), '\pL+|\PL+'),
        lambda word: upper(word[1]) || lower(word[2:])), ''), '') AS name
    FROM district_alias_candidates
    WHERE suggestion IS NOT NULL
), fixes AS (
    SELECT district, CASE name WHEN 'Namakkal *' THEN 'Namakkal' WHEN 'Tuticorin' THEN 'Thoothukkudi'
                               WHEN 'Kancheepuram' THEN 'Kanchipuram' WHEN 'Viluppuram' THEN 'Villupuram'
                               WHEN 'Thiruvallur' THEN 'Tiruvallur' WHEN 'The Nilgiris' THEN 'Nilgiris'
                               ELSE name END AS fixed
    FROM titled
), parts AS (
    SELECT state, district, fixed, demand * weight / (3 + count(*) OVER (PARTITION BY pincode, "Month") / 3) AS part
    FROM valid_records JOIN month_weights ON name = "Month" LEFT JOIN fixes USING (district)
)
SELECT coalesce(state, '') AS state, coalesce(fixed, district, '') AS district, count(*) AS records,
       count(*) FILTER (fixed <> district) AS fixed_records, sum(part) AS total_ema
FROM parts
GROUP BY 1, 2
