-- uses: clean_districts, survey_keys
-- Each published district with the table and id of its shape.
SELECT *, 'national_districts' AS source, dist_id AS id FROM clean_districts WHERE city IS DISTINCT FROM 'HồChíMinh'
UNION ALL
SELECT d.*, 'survey_districts', fid::VARCHAR
FROM clean_districts d JOIN survey_keys s ON s.layer = 'district' AND s.dist_en = d.dist_en
WHERE city = 'HồChíMinh'
