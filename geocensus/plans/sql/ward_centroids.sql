-- uses: shape_centres
SELECT id AS gid_3, lon, lat FROM shape_centres WHERE source = 'national_wards'
