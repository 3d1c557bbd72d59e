-- uses: shape_vertices
SELECT id AS gid_2, polygon_no, ring_no, vertex_no, x, y, lon, lat
FROM shape_vertices
WHERE source = 'national_districts'
