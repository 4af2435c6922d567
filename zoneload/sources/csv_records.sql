-- Every record of every uploaded feed file and directory issue. Record 0 is the header.
WITH texts AS (
    -- Latin-1 maps each byte to the code point of the same number.
    SELECT 'upload' AS kind, upload_id AS file_id,
           array_to_string(list_transform(regexp_extract_all(hex(content), '..'),
                                          lambda byte: chr(('0x' || byte)::INT)), '') AS text
    FROM (SELECT DISTINCT upload_id, content FROM feed_files)
    UNION ALL
    SELECT 'issue', issue_id, regexp_replace(decode(content), '^\x{FEFF}', '') FROM directory_files
), split AS (
    SELECT kind, file_id,
           list_filter(
               regexp_extract_all(replace(text, chr(13) || chr(10), chr(10)),
                                  '(?:"(?:""|[^"])*"?)?[^,\n]*(?:,(?:"(?:""|[^"])*"?)?[^,\n]*)*'),
               lambda line: line <> '') AS lines
    FROM texts
), records AS (
    SELECT kind, file_id, generate_subscripts(lines, 1) - 1 AS record_no, unnest(lines) AS line FROM split
), written AS (
    SELECT *, regexp_extract_all(',' || line, ',((?:"(?:""|[^"])*"?)?[^,]*)', 1) AS quoted FROM records
), unquoted AS (
    SELECT kind, file_id, record_no, line, regexp_full_match(quoted[-1], '"(?:""|[^"])*') AS is_open,
           list_transform(quoted, lambda field:
               CASE WHEN field LIKE '"%' THEN replace(field[2:-2], '""', '"') ELSE field END) AS fields
    FROM written
)
SELECT *, list_transform(fields, lambda field:
    CASE WHEN field NOT IN ('', 'NA', 'N/A', 'NULL', 'null', 'None', 'NaN', 'nan') THEN field END) AS cells
FROM unquoted
