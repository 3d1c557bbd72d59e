-- The rows of all three reports with filled labels and without subtotals.
WITH printed AS (
    SELECT 'population' AS source, file, row_no, city, district, ward FROM census_population
    UNION ALL SELECT 'households', file, row_no, city, district, ward FROM census_households
    UNION ALL SELECT 'age', file, row_no, city, district, NULL FROM census_age
), filled AS (
    SELECT source, file, row_no,
           last_value(city IGNORE NULLS) OVER above AS city,
           last_value(district IGNORE NULLS) OVER above AS district,
           ward
    FROM printed
    WINDOW above AS (PARTITION BY source, file ORDER BY row_no)
)
SELECT * FROM filled
WHERE coalesce(city, '') NOT LIKE '%Tổng số%'
  AND (source = 'age' OR coalesce(district, '') NOT LIKE '%Tổng số%')
