-- uses: matched_pincodes
WITH loads AS (
    SELECT state, greatest(EMA_i, 0) AS amount, row_number() OVER heaviest AS place,
           sum(greatest(EMA_i, 0)) OVER heaviest AS running, count(*) OVER (PARTITION BY state) AS n
    FROM matched_pincodes
    WHERE state IS NOT NULL
    WINDOW heaviest AS (PARTITION BY state ORDER BY EMA_i DESC, pincode)
)
-- running - place * amount is the sum of a load's differences from all heavier ones.
SELECT state, count(*) AS pincodes, sum(amount) AS total_load,
       sum(running - place * amount) / nullif(count(*) * total_load, 0) AS gini,
       sum(amount) FILTER (place <= ceil(n / 10)) / nullif(total_load, 0) AS top_tenth_share
FROM loads
GROUP BY state
