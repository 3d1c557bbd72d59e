-- uses: report_rows
WITH cells AS (
    SELECT file, row_no, string_split(band, '_') AS parts, persons
    FROM census_age UNPIVOT INCLUDE NULLS (persons FOR band IN (COLUMNS('^(urban|rural)_[0-9]')))
)
SELECT file, row_no, city, district, parts[1] AS settlement, parts[2]::INT AS age_from,
       try_cast(parts[3] AS INT) AS age_to, coalesce(persons, 0) AS persons
FROM report_rows JOIN cells USING (file, row_no)
WHERE source = 'age'
