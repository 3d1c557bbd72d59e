-- uses: clean_wards, survey_keys
-- Each published ward with the table and id of its shape.
SELECT *, 'national_wards' AS source, ward_id AS id FROM clean_wards WHERE city IS DISTINCT FROM 'HồChíMinh'
UNION ALL
SELECT w.*, 'survey_wards', fid::VARCHAR
FROM clean_wards w JOIN survey_keys s ON s.layer = 'ward' AND s.dist_en = w.dist_en AND s.ward_en = w.ward_en
WHERE city = 'HồChíMinh'
