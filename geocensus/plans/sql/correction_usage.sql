-- uses: flatten_pivot, correction_steps, map_names
WITH hits AS (
    SELECT applied_rule AS rule_no FROM flatten_pivot JOIN correction_steps ON field = 'city' AND label = city
    UNION ALL SELECT applied_rule FROM flatten_pivot JOIN correction_steps ON field = 'ward' AND label = ward
    UNION ALL SELECT unnest(applied_rules) FROM map_names
)
SELECT r.rule_no, kind, pattern, count(hits.rule_no) AS n_rows
FROM name_rules r LEFT JOIN hits ON hits.rule_no = r.rule_no
WHERE kind IN ('district_name', 'ward_name', 'ward_id', 'census_city', 'census_ward')
GROUP BY ALL
