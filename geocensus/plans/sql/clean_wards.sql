-- uses: map_names, clean_districts
SELECT d.*, gid_3 AS ward_id, name AS ward, title AS ward_title, name_en AS ward_en, title_en AS ward_title_en
FROM national_wards
JOIN map_names ON layer = 'ward' AND id = gid_3
JOIN clean_districts d ON dist_id = gid_2
