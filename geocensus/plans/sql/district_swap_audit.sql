-- uses: clean_districts, survey_keys
WITH units AS (
    SELECT 'national' AS side, dist_id AS unit_id, dist_en FROM clean_districts WHERE city = 'HồChíMinh'
    UNION ALL SELECT 'survey', fid::VARCHAR, dist_en FROM survey_keys WHERE layer = 'district'
)
SELECT u.*, count(o.side) AS n_partners, ['unmatched', 'single', 'multiple'][least(count(o.side), 2) + 1] AS outcome
FROM units u LEFT JOIN units o ON o.dist_en = u.dist_en AND o.side <> u.side
GROUP BY ALL
