-- uses: scan_geojson
SELECT gid_3, path, modified_at, gid_2, name_3, type_3, n_vertices,
       count(DISTINCT path) OVER (PARTITION BY gid_3) AS n_files
FROM scan_geojson JOIN source_files USING (path)
WHERE path LIKE '%/wards.geojson' AND gid_3 IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY gid_3 ORDER BY modified_at DESC, path DESC, feature_no DESC) = 1
