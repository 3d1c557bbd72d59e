-- uses: report_rows
WITH cells AS (
    SELECT file, row_no, right(band, 1)::INT AS size, coalesce(n, 0) AS n
    FROM census_households UNPIVOT INCLUDE NULLS (n FOR band IN (COLUMNS('_size_')))
)
SELECT file, row_no, city, district, ward,
       (sum(n) FILTER (size = 1))::BIGINT AS size_1, (sum(n) FILTER (size = 2))::BIGINT AS size_2,
       (sum(n) FILTER (size = 3))::BIGINT AS size_3, (sum(n) FILTER (size = 4))::BIGINT AS size_4,
       (sum(n) FILTER (size >= 5))::BIGINT AS size_5_up, sum(n)::BIGINT AS households,
       CASE WHEN sum(n) > 0 THEN sum(n * size) / sum(n) END AS mean_size
FROM report_rows JOIN cells USING (file, row_no)
WHERE source = 'households'
GROUP BY ALL
