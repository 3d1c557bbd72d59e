WITH labels AS (
    SELECT 'district' AS layer, fid, 'dist' AS field, replace(dist_name, 'District', 'Quan') AS label
    FROM survey_districts
    UNION ALL SELECT 'ward', fid, 'dist', replace(dist_name, 'District', 'Quan') FROM survey_wards
    UNION ALL SELECT 'ward', fid, 'ward', replace(com_name, 'Ward', 'Phuong') FROM survey_wards
), stripped AS (
    SELECT layer, fid, field,
           coalesce(regexp_replace(substr(text, length(pattern) + 1), '^[\s\pZ]+|[\s\pZ]+$', '', 'g'), text) AS plain
    FROM (SELECT *, replace(lower(label), ' ', '') AS text FROM labels)
    LEFT JOIN name_rules ON kind = 'survey_title' AND starts_with(text, pattern)
    QUALIFY row_number() OVER (PARTITION BY layer, fid, field ORDER BY rule_no) = 1
)
SELECT layer, fid, max(plain) FILTER (field = 'dist') AS dist_en, max(plain) FILTER (field = 'ward') AS ward_en
FROM stripped
GROUP BY layer, fid
