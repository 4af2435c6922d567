-- uses: yearly_loads, build_geo_master
WITH scores AS (
    SELECT *, coalesce((EMA_i - avg(EMA_i) OVER same) / nullif(stddev_pop(EMA_i) OVER same, 0), 0) AS z
    FROM yearly_loads
    WINDOW same AS (PARTITION BY "year")
), ranked AS (
    SELECT "year", pincode, statename, z,
           row_number() OVER (PARTITION BY "year" ORDER BY round(EMA_i, 6) DESC, pincode) AS place
    FROM scores JOIN build_geo_master USING (pincode)
)
SELECT pincode, coalesce(a.statename, b.statename) AS state,
       CASE WHEN a.place <= 200 AND b.place <= 200 THEN 'stayed' WHEN a.place <= 200 THEN 'left' ELSE 'entered' END
           AS movement,
       a.place AS position_2024, b.place AS position_2025, a.z AS z_2024, b.z AS z_2025
FROM (FROM ranked WHERE "year" = 2024) a FULL JOIN (FROM ranked WHERE "year" = 2025) b USING (pincode)
WHERE a.place <= 200 OR b.place <= 200
