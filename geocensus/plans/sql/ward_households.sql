-- uses: named_rows, ward_links, ward_sources, shape_measures
SELECT DISTINCT ward_id, n.city, n.district, n.ward, n.city_title, n.dist_title, n.ward_title, area_sqm,
       urban_size_1 AS urban_1, urban_size_2 AS urban_2, urban_size_3 AS urban_3, urban_size_4 AS urban_4,
       list_sum([0, urban_size_5, urban_size_6, urban_size_7])::BIGINT AS urban_5,
       list_sum([0, rural_size_1, rural_size_2])::BIGINT AS rural_1_2,
       rural_size_3 AS rural_3, rural_size_4 AS rural_4,
       list_sum([0, rural_size_5, rural_size_6, rural_size_7])::BIGINT AS rural_5
FROM named_rows n
JOIN ward_links USING (source, file, row_no)
JOIN census_households USING (file, row_no)
LEFT JOIN (SELECT ward_id, area_sqm FROM ward_sources JOIN shape_measures USING (source, id)) USING (ward_id)
WHERE source = 'households'
