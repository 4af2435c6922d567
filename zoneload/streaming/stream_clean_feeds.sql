-- uses: bulk_rows
SELECT feed, coalesce("Month", '') AS "Month", coalesce(reason, 'accepted') AS outcome,
       count(*) AS total_rows, count(DISTINCT clean_state) AS states
FROM bulk_rows
GROUP BY ALL
