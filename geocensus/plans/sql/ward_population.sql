-- uses: normalize_admin, match_wards, ward_sources, shape_measures
SELECT DISTINCT ward_id, n.city, n.district, n.ward, n.city_title, n.dist_title, n.ward_title, area_sqm,
       total, urban, rural, round_even(total / nullif(area_sqm, 0) * 1e6, 0) AS pop_density
FROM normalize_admin n
JOIN census_population USING (file, row_no)
JOIN match_wards USING (file, row_no)
LEFT JOIN (ward_sources JOIN shape_measures USING (source, id)) USING (ward_id)
