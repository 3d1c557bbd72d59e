-- uses: leftover_names, unclaimed_wards
SELECT city_en, ward_en, n.dist_en AS census_dist_en, ward_id, dist_id, w.dist_en AS map_dist_en
FROM leftover_names n JOIN unclaimed_wards w USING (city_en, ward_en)
QUALIFY count(*) OVER (PARTITION BY city_en, ward_en) = 1
