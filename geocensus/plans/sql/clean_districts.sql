-- uses: map_names
SELECT name_1 AS city, lower(translate(strip_accents(name_1), 'ĐđÐð ' || chr(160), 'dddd')) AS city_en,
       gid_2 AS dist_id, name AS district, title AS dist_title, name_en AS dist_en, title_en AS dist_title_en
FROM national_districts JOIN map_names ON layer = 'district' AND id = gid_2
