-- uses: normalize_admin, match_wards
SELECT DISTINCT city_en, dist_en, ward_en
FROM normalize_admin JOIN match_wards USING (file, row_no)
WHERE ward_id IS NULL AND city_en IS NOT NULL AND dist_en IS NOT NULL AND ward_en IS NOT NULL
