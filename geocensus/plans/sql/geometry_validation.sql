-- uses: shape_edges
WITH sides AS (
    SELECT * FROM shape_edges WHERE source = 'national_wards'
), stored_rings AS (
    SELECT gid_3, unnest(flatten(geometry)) AS ring FROM national_wards
), found AS (
    SELECT id, polygon_no, ring_no, 'open_ring' AS defect FROM sides WHERE is_closing AND a <> b
    UNION SELECT id, polygon_no, ring_no, 'repeated_vertex' FROM sides WHERE NOT is_closing AND a = b
    UNION SELECT id, polygon_no, ring_no, 'out_of_range' FROM sides WHERE abs(a.u) > 180 OR abs(a.v) > 90
    UNION
    SELECT id, polygon_no, ring_no, 'wrong_winding' FROM sides
    GROUP BY ALL
    HAVING if(ring_no = 0, 1, -1) * sum((a.u - o.u) * (b.v - o.v) - (b.u - o.u) * (a.v - o.v)) < 0
    UNION
    SELECT id, polygon_no, ring_no, 'self_crossing' FROM sides e JOIN sides f USING (id, polygon_no, ring_no)
    WHERE sign((e.b.u - e.a.u) * (f.a.v - e.a.v) - (e.b.v - e.a.v) * (f.a.u - e.a.u))
        * sign((e.b.u - e.a.u) * (f.b.v - e.a.v) - (e.b.v - e.a.v) * (f.b.u - e.a.u)) < 0
      AND sign((f.b.u - f.a.u) * (e.a.v - f.a.v) - (f.b.v - f.a.v) * (e.a.u - f.a.u))
        * sign((f.b.u - f.a.u) * (e.b.v - f.a.v) - (f.b.v - f.a.v) * (e.b.u - f.a.u)) < 0
)
SELECT id AS gid_3, defect, count(*) AS n_rings FROM found GROUP BY ALL
UNION ALL SELECT gid_3, 'short_ring', count(*) FROM stored_rings WHERE len(ring) < 4 GROUP BY gid_3
UNION ALL SELECT gid_3, 'missing', 0 FROM national_wards ANTI JOIN stored_rings USING (gid_3)
