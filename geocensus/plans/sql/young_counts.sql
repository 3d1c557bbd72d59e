-- uses: unpivot_age
SELECT file, row_no,
       (sum(persons) FILTER (settlement = 'urban'))::BIGINT AS urban_15_34,
       (sum(persons) FILTER (settlement = 'rural'))::BIGINT AS rural_15_34,
       sum(persons)::BIGINT AS total_15_34
FROM unpivot_age
WHERE age_from BETWEEN 15 AND 30
GROUP BY file, row_no
