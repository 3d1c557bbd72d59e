-- uses: labelled_rows, label_parts
SELECT r.source, r.file, r.row_no,
       c.name AS city, d.name AS district, w.name AS ward,
       c.title AS city_title, d.title AS dist_title, w.title AS ward_title,
       c.name_en AS city_en, d.name_en AS dist_en, w.name_en AS ward_en,
       c.title_en AS city_title_en, d.title_en AS dist_title_en, w.title_en AS ward_title_en
FROM labelled_rows r
LEFT JOIN label_parts c ON c.field = 'city' AND c.label = r.city
LEFT JOIN label_parts d ON d.field = 'district' AND d.label = r.district
LEFT JOIN label_parts w ON w.field = 'ward' AND w.label = r.ward
