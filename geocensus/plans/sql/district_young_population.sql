-- uses: named_rows, young_counts, match_districts, district_sources, shape_measures
SELECT DISTINCT dist_id, city, district, city_title, dist_title, area_sqm, urban_15_34, rural_15_34, total_15_34,
       round_even(total_15_34 / nullif(area_sqm, 0) * 1e6, 0) AS dense_15_34
FROM named_rows
JOIN young_counts USING (file, row_no)
JOIN match_districts USING (file, row_no)
LEFT JOIN (SELECT dist_id, area_sqm FROM district_sources JOIN shape_measures USING (source, id)) USING (dist_id)
WHERE source = 'age'
