-- uses: shape_vertices
-- Each edge from vertex a to vertex b, with its ring's first vertex o.
SELECT source, id, polygon_no, ring_no, vertex_no, a, first_value(a) OVER ring AS o,
       coalesce(lead(a) OVER ring, first_value(a) OVER ring) AS b, lead(a) OVER ring IS NULL AS is_closing
FROM (SELECT *, {u: u, v: v, lon: lon, lat: lat, x: x, y: y} AS a FROM shape_vertices)
WINDOW ring AS (PARTITION BY source, id, polygon_no, ring_no ORDER BY vertex_no)
