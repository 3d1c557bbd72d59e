WITH labelled AS (
    SELECT *, lag(row_no) OVER (PARTITION BY file ORDER BY row_no) AS first_row
    FROM census_population
    WHERE district IS NOT NULL
)
SELECT s.file, s.row_no, left(s.district, length(s.district) - length(' Tổng số')) AS district,
       count(r.row_no) AS n_rows, coalesce(s.total, 0) AS stated_total,
       (coalesce(s.total, 0) - coalesce(sum(r.total), 0))::BIGINT AS total_gap,
       (coalesce(s.urban, 0) - coalesce(sum(r.urban), 0))::BIGINT AS urban_gap,
       (coalesce(s.rural, 0) - coalesce(sum(r.rural), 0))::BIGINT AS rural_gap,
       total_gap = 0 AND urban_gap = 0 AND rural_gap = 0 AS agrees
FROM labelled s LEFT JOIN census_population r ON r.file = s.file AND r.row_no >= s.first_row AND r.row_no < s.row_no
WHERE s.district LIKE '% Tổng số'
GROUP BY s.file, s.row_no, s.district, s.total, s.urban, s.rural
