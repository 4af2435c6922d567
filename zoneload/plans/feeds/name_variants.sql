-- uses: bulk_rows
WITH spellings AS (
    SELECT feed, 'state' AS field, state AS raw_name, titled[1] AS tidy_name, clean_state AS clean_name FROM bulk_rows
    UNION ALL
    SELECT feed, 'district', district, titled[2], clean_district FROM bulk_rows
)
SELECT field, raw_name, clean_name,
       CASE WHEN clean_name IS NULL THEN 'nulled'
            WHEN clean_name <> tidy_name THEN 'replaced'
            WHEN clean_name <> raw_name THEN 'reformatted'
            ELSE 'unchanged' END AS treatment,
       count(*) AS total_rows, count(DISTINCT feed)::INT AS feeds
FROM spellings
WHERE raw_name IS NOT NULL
GROUP BY ALL
