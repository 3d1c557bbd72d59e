-- uses: unpivot_age
WITH bands AS (
    SELECT file, row_no, city, district, age_from, sum(greatest(persons, 0)) AS n FROM unpivot_age GROUP BY ALL
), running AS (
    SELECT *, sum(n) OVER (PARTITION BY file, row_no ORDER BY age_from) AS reached,
           sum(n) OVER (PARTITION BY file, row_no) / 2 AS half
    FROM bands
)
SELECT file, row_no, city, district,
       (sum(n) FILTER (age_from < 15))::BIGINT AS children,
       (sum(n) FILTER (age_from BETWEEN 15 AND 60))::BIGINT AS working_age,
       (sum(n) FILTER (age_from >= 65))::BIGINT AS elderly,
       (children + elderly) / nullif(working_age, 0) AS dependency_ratio,
       arg_min(age_from + 5 * (half - (reached - n)) / n, age_from) FILTER (reached >= half AND half > 0) AS median_age
FROM running
GROUP BY file, row_no, city, district
