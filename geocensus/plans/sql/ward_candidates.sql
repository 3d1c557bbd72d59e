-- uses: named_rows, mapped_wards
-- One join per tier.
SELECT source, file, row_no, ward_id, 1 AS tier
FROM named_rows JOIN mapped_wards USING (city, district, ward, dist_title, ward_title)
UNION ALL
SELECT source, file, row_no, ward_id, 2
FROM named_rows JOIN mapped_wards USING (city_en, dist_en, ward_en, dist_title_en, ward_title_en)
UNION ALL
SELECT source, file, row_no, ward_id, 3 FROM named_rows JOIN mapped_wards USING (city, district, ward)
UNION ALL
SELECT source, file, row_no, ward_id, 4 FROM named_rows JOIN mapped_wards USING (city_en, dist_en, ward_en)
