SELECT label,
       coalesce(regexp_replace(substr(label, length(pattern) + 1), '^[\s\pZ]+|[\s\pZ]+$', '', 'g'), label) AS bare_name,
       coalesce(replacement, label) AS title
FROM (SELECT DISTINCT unnest([city, district, ward]) AS label FROM census_population)
LEFT JOIN name_rules ON kind = 'title' AND starts_with(lower(label), pattern)
WHERE label IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY label ORDER BY rule_no) = 1
