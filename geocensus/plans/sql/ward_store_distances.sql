-- uses: atlas_shapes, shape_centres, ward_atlas, current_stores
-- By brute force, to check the grid search against.
SELECT ward_id, total, store_id, chain,
       2 * 6371008.8e0 * asin(sqrt(
           sin(radians(s.lat - c.lat) / 2)^2
           + cos(radians(c.lat)) * cos(radians(s.lat)) * sin(radians(s.lon - c.lon) / 2)^2
       )) AS distance_m
FROM atlas_shapes
JOIN shape_centres c USING (source, id)
JOIN ward_atlas w USING (ward_id)
LEFT JOIN current_stores s ON s.active
WHERE w.area_sqm > 0
