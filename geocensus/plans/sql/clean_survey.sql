-- uses: survey_keys, shape_measures
SELECT k.*, n_vertices, min_lon, min_lat, max_lon, max_lat
FROM survey_keys k JOIN shape_measures ON source = 'survey_' || layer || 's' AND id = fid::VARCHAR
