-- uses: labelled_rows
-- Each distinct label after each of its corrections in turn.
WITH RECURSIVE turns AS (
    SELECT *, row_number() OVER (PARTITION BY kind ORDER BY rule_no) AS turn FROM name_rules
), labels AS (
    SELECT 'city' AS field, city AS label FROM labelled_rows
    UNION SELECT 'district', district FROM labelled_rows
    UNION SELECT 'ward', ward FROM labelled_rows
), steps AS (
    SELECT field, label, 0::BIGINT AS turn, label AS corrected, NULL::BIGINT AS applied_rule FROM labels
    UNION ALL
    SELECT s.field, s.label, t.turn, replace(s.corrected, t.pattern, t.replacement),
           CASE WHEN contains(s.corrected, t.pattern) THEN t.rule_no END
    FROM steps s JOIN turns t ON t.kind = 'census_' || s.field AND t.turn = s.turn + 1
)
SELECT * FROM steps
