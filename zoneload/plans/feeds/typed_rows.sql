-- The rules for days, pincodes, counts and names, applied to bulk rows (row_id) and uploaded ones (upload_id).
-- uses: feed_rows, upload_rows
WITH cells AS (
    SELECT * FROM feed_rows UNION ALL BY NAME SELECT * FROM upload_rows
), parts AS (
    SELECT *, regexp_extract(txn_date, '^ *(\d+[-/.](?:\d+|[A-Za-z]{3})[-/.]\d+)(?:[ T]|$)', 1) AS day_text,
           regexp_replace(split_part(pincode, '.', 1), '[^0-9]', '', 'g') AS digits,
           list_transform([infant, child, adult], lambda cell:
               CASE WHEN regexp_full_match(cell, ' *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *')
                         AND isfinite(try_cast(cell AS DOUBLE)) THEN try_cast(cell AS DOUBLE) END) AS numbers,
           list_transform([state, district], lambda cell:
               CASE WHEN cell NOT IN ('NA', 'N/A', 'NULL', 'null', 'None', 'NaN', 'nan')
                    THEN nullif(regexp_replace(cell, '^[\t-\r\x85\pZ]+|[\t-\r\x85\pZ]+$', '', 'g'), '') END) AS stripped
    FROM cells
), typed AS (
    SELECT *,
           CASE WHEN regexp_matches(day_text, '^\d{4}-') THEN try_strptime(day_text, '%Y-%m-%d')
                WHEN regexp_matches(day_text, '\D\d{4}$')
                THEN try_strptime(day_text, ['%d-%m-%Y', '%d/%m/%Y', '%d.%m.%Y', '%d-%b-%Y'])
                WHEN regexp_matches(day_text, '\D\d\d$')
                THEN try_strptime(day_text[:-3] || '20' || day_text[-2:], ['%d-%m-%Y', '%d/%m/%Y'])
           END::DATE AS txn_day,
           list_transform(numbers, lambda number: coalesce(number, 0)) AS counts,
           list_transform(stripped, lambda name: array_to_string(list_transform(
               regexp_extract_all(name, '\pL+|\PL+'), lambda word: upper(word[1]) || lower(word[2:])), '')) AS titled
    FROM parts
)
SELECT * EXCLUDE (day_text, digits, stripped),
       CASE WHEN length(digits) = 6 THEN digits END AS valid_pincode,
       coalesce(monthname(txn_day), month_label) AS "Month",
       CASE WHEN feed = 'enrolment' THEN 1.5 * counts[1] + 1.2 * counts[2] + counts[3]
            ELSE 1.5 * counts[2] + 1.2 * counts[3] END AS score,
       CASE WHEN titled[1] IN ('100000', 'Select') THEN NULL
            WHEN titled[1] IN ('Westbengal', 'West Bangal') THEN 'West Bengal'
            WHEN titled[1] = 'Orissa' THEN 'Odisha'
            WHEN titled[1] = 'Pondicherry' THEN 'Puducherry'
            WHEN titled[1] IN ('Dadra & Nagar Haveli', 'Daman & Diu') THEN 'Dadra and Nagar Haveli and Daman and Diu'
            WHEN titled[1] = 'Jammu & Kashmir' THEN 'Jammu and Kashmir'
            WHEN titled[1] = 'Andaman & Nicobar Islands' THEN 'Andaman and Nicobar Islands'
            ELSE titled[1] END AS clean_state,
       CASE titled[2] WHEN 'Namakkal *' THEN 'Namakkal'
                      WHEN 'Tuticorin' THEN 'Thoothukkudi'
                      WHEN 'Kancheepuram' THEN 'Kanchipuram'
                      WHEN 'Viluppuram' THEN 'Villupuram'
                      WHEN 'Thiruvallur' THEN 'Tiruvallur'
                      WHEN 'The Nilgiris' THEN 'Nilgiris'
                      ELSE titled[2] END AS clean_district,
       CASE WHEN coalesce(pincode, '') IN ('', 'NA', 'N/A', 'NULL', 'null', 'None', 'NaN', 'nan') THEN 'missing_pincode'
            WHEN length(digits) <> 6 THEN 'bad_pincode'
            WHEN coalesce(txn_date, '') IN ('', 'NA', 'N/A', 'NULL', 'null', 'None', 'NaN', 'nan') THEN 'missing_date'
            WHEN txn_day IS NULL THEN 'bad_date' END AS reason
FROM typed
