-- uses: district_sources, shape_measures
SELECT d.* EXCLUDE (source, id), n_vertices, min_lon, min_lat, max_lon, max_lat
FROM district_sources d JOIN shape_measures USING (source, id)
