-- The rules for directory lines, applied to the list itself (no issue_id) and to its later issues.
-- uses: read_directory_files
WITH lines AS (
    SELECT NULL::BIGINT AS issue_id, line_no, pincode, district, statename, latitude, longitude FROM postal_directory
    UNION ALL
    SELECT * FROM read_directory_files
), typed AS (
    SELECT issue_id, line_no, nullif(regexp_extract(split_part(trim(pincode, ' '), '.', 1), '^\d+$'), '') AS pincode,
           list_transform([district, statename, latitude, longitude], lambda cell:
               CASE WHEN cell NOT IN ('', 'NA', 'N/A', 'NULL', 'null', 'None', 'NaN', 'nan') THEN cell END) AS cells,
           list_transform([latitude, longitude], lambda cell:
               CASE WHEN regexp_full_match(cell, ' *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *')
                         AND isfinite(try_cast(cell AS DOUBLE)) THEN try_cast(cell AS DOUBLE) END) AS degrees
    FROM lines
)
SELECT issue_id, line_no, pincode, cells[1] AS district, cells[2] AS statename,
       degrees[1] AS latitude, degrees[2] AS longitude,
       CASE WHEN cells[3] IS NULL OR cells[4] IS NULL THEN 'missing_coordinate'
            WHEN degrees[1] = 0 OR degrees[2] = 0 THEN 'zero_coordinate'
            WHEN pincode IS NULL THEN 'bad_pincode' END AS fault
FROM typed
