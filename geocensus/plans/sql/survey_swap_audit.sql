-- uses: clean_wards, survey_keys
WITH units AS (
    SELECT 'national' AS side, ward_id AS unit_id, dist_en, ward_en FROM clean_wards WHERE city = 'HồChíMinh'
    UNION ALL SELECT 'survey', fid::VARCHAR, dist_en, ward_en FROM survey_keys WHERE layer = 'ward'
)
SELECT u.*, count(o.side) AS n_partners, ['unmatched', 'single', 'multiple'][least(count(o.side), 2) + 1] AS outcome
FROM units u LEFT JOIN units o ON o.dist_en = u.dist_en AND o.ward_en = u.ward_en AND o.side <> u.side
GROUP BY ALL
