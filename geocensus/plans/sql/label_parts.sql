-- uses: correction_steps
WITH compact AS (
    SELECT field, label, corrected, replace(corrected, ' ', '') AS text
    FROM correction_steps
    QUALIFY row_number() OVER (PARTITION BY field, label ORDER BY turn DESC) = 1
), split AS (
    SELECT field, label, corrected,
           coalesce(regexp_replace(substr(text, length(pattern) + 1), '^[\s\pZ]+|[\s\pZ]+$', '', 'g'), text) AS bare,
           coalesce(replacement, text) AS title
    FROM compact LEFT JOIN name_rules ON kind = 'title' AND starts_with(lower(text), pattern)
    QUALIFY row_number() OVER (PARTITION BY field, label ORDER BY rule_no) = 1
)
SELECT field, label, corrected, title,
       if(regexp_full_match(bare, '[0-9]+'), coalesce(nullif(ltrim(bare, '0'), ''), '0'), bare) AS name,
       lower(translate(strip_accents(name), 'ĐđÐð ' || chr(160), 'dddd')) AS name_en,
       lower(translate(strip_accents(title), 'ĐđÐð ' || chr(160), 'dddd')) AS title_en
FROM split
