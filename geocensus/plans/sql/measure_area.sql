-- uses: shape_measures
SELECT id AS gid_3, area_sqm FROM shape_measures WHERE source = 'national_wards'
