-- uses: flatten_pivot
WITH RECURSIVE turns AS (
    SELECT *, row_number() OVER (PARTITION BY kind ORDER BY pass, rule_no) AS turn
    FROM name_rules, (VALUES (1), (2)) AS passes(pass)
), addresses AS (
    SELECT city, ward FROM flatten_pivot
    UNION ALL SELECT city, ward FROM census_revisions
    UNION ALL SELECT city, ward FROM store_updates
), labels AS (
    SELECT field, label, count(*) AS n_rows FROM addresses UNPIVOT (label FOR field IN (city, ward)) GROUP BY ALL
), steps AS (
    SELECT *, 0::BIGINT AS turn, 1 AS pass, label AS text, NULL::BIGINT AS applied_rule FROM labels
    UNION ALL
    SELECT s.field, s.label, s.n_rows, t.turn, t.pass, replace(s.text, t.pattern, t.replacement),
           CASE WHEN contains(s.text, t.pattern) THEN t.rule_no END
    FROM steps s JOIN turns t ON t.kind = 'census_' || s.field AND t.turn = s.turn + 1
)
SELECT field, label, arg_max(text, turn) FILTER (pass = 1) AS corrected,
       string_agg(applied_rule::VARCHAR, ',' ORDER BY turn) FILTER (pass = 1) AS rule_nos,
       n_rows, arg_max(text, turn) = corrected AS is_stable
FROM steps
GROUP BY field, label, n_rows
HAVING rule_nos IS NOT NULL
