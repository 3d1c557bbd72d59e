-- uses: ward_edges, measure_area
WITH outline AS (
    SELECT gid_1, min(metres) AS metres
    FROM ward_edges JOIN national_wards USING (gid_3)
    GROUP BY gid_1, edge
    HAVING count(*) % 2 = 1
), cities AS (
    SELECT gid_1, count(*) AS n_wards, sum(area_sqm) AS area_sqm
    FROM national_wards JOIN measure_area USING (gid_3)
    WHERE gid_1 IS NOT NULL
    GROUP BY gid_1
)
SELECT gid_1, n_wards, count(metres) AS n_edges, coalesce(sum(metres), 0) AS outline_m, area_sqm
FROM cities LEFT JOIN outline USING (gid_1)
GROUP BY ALL
