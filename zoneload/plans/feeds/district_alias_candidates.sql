-- uses: clean_feed_rows, build_geo_master
WITH known AS (
    SELECT DISTINCT district AS name, regexp_replace(lower(district), '[^\pL\p{Nd}]', '', 'g') AS form
    FROM build_geo_master
    WHERE district IS NOT NULL
), unlisted AS (
    SELECT district, regexp_replace(lower(district), '[^\pL\p{Nd}]', '', 'g') AS form, count(*) AS total_rows
    FROM clean_feed_rows
    WHERE district IS NOT NULL AND lower(district) NOT IN (SELECT lower(name) FROM known)
    GROUP BY ALL
), measured AS (
    -- levenshtein counts bytes, so each character is first replaced by a one-byte stand-in.
    SELECT district, name, list_distinct(string_split(u.form || k.form, '')) AS alphabet,
           levenshtein(
               array_to_string(list_transform(string_split(u.form, ''), lambda c: chr(list_position(alphabet, c))), ''),
               array_to_string(list_transform(string_split(k.form, ''), lambda c: chr(list_position(alphabet, c))), '')
           )::INT AS distance
    FROM unlisted u JOIN known k ON length(k.form) BETWEEN length(u.form) - 2 AND length(u.form) + 2
    WHERE u.form <> '' AND k.form <> ''
), closest AS (
    SELECT district, name AS suggestion, distance
    FROM measured
    WHERE distance <= 2
    QUALIFY row_number() OVER (PARTITION BY district ORDER BY distance, name) = 1
)
SELECT district, total_rows, suggestion, distance FROM unlisted LEFT JOIN closest USING (district)
