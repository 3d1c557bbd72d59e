-- uses: ward_edges
WITH owned AS (SELECT gid_3, edge, min(metres) AS metres FROM ward_edges GROUP BY ALL)
SELECT a.gid_3 AS gid_a, b.gid_3 AS gid_b, count(*) AS n_edges, sum(a.metres) AS border_m
FROM owned a JOIN owned b ON a.edge = b.edge AND a.gid_3 < b.gid_3
GROUP BY ALL
