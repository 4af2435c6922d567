-- uses: parsed_uploads
WITH layouts AS (
    SELECT feed, header AS names, uploaded_at,
           ['date', 'state', 'district', 'pincode'] || list_filter(count_columns, lambda c: c IS NOT NULL) AS standard
    FROM parsed_uploads
    WHERE is_csv AND is_current AND header IS NOT NULL
), compared AS (
    SELECT *, list_filter(list_transform(standard, lambda c: list_position(names, c)), lambda p: p > 0) AS places
    FROM layouts
)
SELECT feed, array_to_string(names, '|') AS header, count(*) AS files,
       min(uploaded_at) AS first_upload, max(uploaded_at) AS last_upload,
       coalesce(array_to_string(list_filter(standard, lambda c: NOT list_contains(names, c)), '|'), '') AS absent,
       coalesce(array_to_string(list_filter(names, lambda c: NOT list_contains(standard, c)), '|'), '') AS extra,
       places <> list_sort(places) AS reordered
FROM compared
GROUP BY ALL
