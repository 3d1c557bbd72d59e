-- uses: ward_sources, shape_measures
SELECT w.* EXCLUDE (source, id), n_vertices, min_lon, min_lat, max_lon, max_lat
FROM ward_sources w JOIN shape_measures USING (source, id)
