-- uses: shape_measures
SELECT gid_3, gid_1, name_3, type_3, coalesce(len(geometry), 0) AS n_polygons,
       coalesce(len(flatten(geometry)), 0) AS n_rings, n_vertices, area_sqm
FROM national_wards JOIN shape_measures ON source = 'national_wards' AND id = gid_3
