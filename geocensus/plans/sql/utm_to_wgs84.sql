-- uses: shape_vertices
SELECT id::BIGINT AS fid, polygon_no, ring_no, vertex_no, lon, lat FROM shape_vertices WHERE source = 'survey_wards'
