-- uses: clean_wards, normalize_admin
WITH vocabulary AS (
    SELECT DISTINCT ward_en AS name, true AS on_map FROM clean_wards
    UNION SELECT ward_en, false FROM normalize_admin ANTI JOIN clean_wards USING (ward_en)
), pieces AS (
    SELECT name, on_map, len(trigrams) AS n, unnest(trigrams) AS trigram
    FROM (SELECT *, list_distinct([substr(name, i, 3) FOR i IN range(1, length(name) - 1)]) AS trigrams FROM vocabulary)
)
SELECT c.name AS census_name, m.name AS map_name, count(*) / (c.n + m.n - count(*)) AS similarity
FROM pieces c JOIN pieces m ON c.trigram = m.trigram AND m.on_map AND NOT c.on_map
GROUP BY c.name, m.name, c.n, m.n
HAVING similarity >= 0.5
