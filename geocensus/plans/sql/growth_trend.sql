WITH points AS (
    SELECT fid, right(figure, 4)::INT - 2025 AS x, ln(persons) AS y
    FROM (SELECT fid, COLUMNS('^pop_') FROM survey_districts) UNPIVOT (persons FOR figure IN (COLUMNS('^pop_')))
    WHERE persons > 0 AND isfinite(persons)
), fitted AS (
    SELECT fid, count(*) AS n,
           (n * sum(x * y) - sum(x) * sum(y)) / nullif(n * sum(x * x) - sum(x) * sum(x), 0) AS slope,
           avg(y) - slope * avg(x) AS intercept
    FROM points
    GROUP BY fid
)
SELECT fid, dist_name, coalesce(n, 0)::INT AS n_years, exp(slope) AS yearly_factor, exp(intercept) AS pop_2025
FROM survey_districts LEFT JOIN fitted USING (fid)
