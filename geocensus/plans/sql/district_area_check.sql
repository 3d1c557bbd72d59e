-- uses: shape_measures, measure_area
WITH districts AS (
    SELECT id AS gid_2, true AS known, area_sqm AS district_sqm FROM shape_measures WHERE source = 'national_districts'
), wards AS (
    SELECT gid_2, count(*) AS n_wards, sum(area_sqm) AS wards_sqm
    FROM national_wards JOIN measure_area USING (gid_3)
    WHERE gid_2 IS NOT NULL
    GROUP BY gid_2
)
SELECT gid_2, known IS NOT NULL AS known_district, district_sqm, coalesce(n_wards, 0) AS n_wards, wards_sqm,
       wards_sqm / nullif(district_sqm, 0) AS coverage
FROM districts FULL JOIN wards USING (gid_2)
