-- The cleaned name and title of each district and ward of the national map.
WITH features AS (
    SELECT 'district' AS layer, gid_2 AS id, regexp_extract(name_2, '^[^(]*') AS text, type_2 AS type
    FROM national_districts
    UNION ALL SELECT 'ward', gid_3, regexp_extract(name_3, '^[^(]*'), type_3 FROM national_wards
), split AS (
    SELECT layer, id,
           coalesce(regexp_replace(substr(text, length(n.pattern) + 1), '^[\s\pZ]+|[\s\pZ]+$', '', 'g'), text) AS bare,
           coalesce(t.replacement, type) AS title
    FROM features
    LEFT JOIN name_rules n ON n.kind = 'title' AND starts_with(lower(text), n.pattern)
    LEFT JOIN name_rules t ON t.kind = 'title' AND starts_with(lower(type), t.pattern)
    QUALIFY row_number() OVER (PARTITION BY layer, id ORDER BY n.rule_no, t.rule_no) = 1
)
SELECT layer, id, coalesce(by_id.replacement, by_name.replacement, bare) AS name, title,
       lower(translate(strip_accents(name), 'ĐđÐð ' || chr(160), 'dddd')) AS name_en,
       lower(translate(strip_accents(title), 'ĐđÐð ' || chr(160), 'dddd')) AS title_en,
       [by_name.rule_no, by_id.rule_no] AS applied_rules
FROM split
LEFT JOIN name_rules by_name ON by_name.kind = layer || '_name' AND by_name.pattern = bare
LEFT JOIN name_rules by_id ON by_id.kind = layer || '_id' AND by_id.pattern = id
QUALIFY row_number() OVER (PARTITION BY layer, id ORDER BY by_name.rule_no, by_id.rule_no) = 1
