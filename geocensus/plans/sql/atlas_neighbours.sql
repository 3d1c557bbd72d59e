-- uses: ward_adjacency, ward_atlas
SELECT w.ward_id, w.density, n.ward_id AS neighbour, n.density AS neighbour_density
FROM (SELECT gid_a, gid_b FROM ward_adjacency UNION ALL SELECT gid_b, gid_a FROM ward_adjacency)
JOIN ward_atlas w ON w.ward_id = gid_a
JOIN ward_atlas n ON n.ward_id = gid_b
