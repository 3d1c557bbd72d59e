-- uses: ward_atlas
SELECT city, (row_number() OVER (PARTITION BY city ORDER BY density DESC, ward_id))::INT AS "position",
       ward_id, total, area_sqm, density
FROM ward_atlas
WHERE density IS NOT NULL
QUALIFY "position" <= 10
