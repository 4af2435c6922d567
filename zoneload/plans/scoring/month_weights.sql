-- The recency weights from January to December.
SELECT number, monthname(make_date(2000, number, 1)) AS name,
       [0.04, 0.06, 0.08, 0.10, 0.13, 0.18, 0.24, 0.32, 0.42, 0.56, 0.75, 1.00][number]::DOUBLE AS weight
FROM generate_series(1, 12) AS months(number)
