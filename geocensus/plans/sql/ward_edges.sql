-- uses: shape_edges
SELECT id AS gid_3, list_sort([[a.u, a.v], [b.u, b.v]]) AS edge,
       2 * 6371008.8e0 * asin(sqrt(sin(radians(b.v - a.v) / 2)^2
                                   + cos(radians(a.v)) * cos(radians(b.v)) * sin(radians(b.u - a.u) / 2)^2)) AS metres
FROM shape_edges
WHERE source = 'national_wards' AND a <> b
