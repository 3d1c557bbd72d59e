-- uses: report_rows, named_rows
-- The last usable row per place, in the population and in the household report.
WITH counts AS (
    SELECT 'population' AS source, file, row_no, total, urban, rural FROM census_population
    UNION ALL SELECT 'households', file, row_no, total, urban_total, rural_total FROM census_households
)
SELECT source, n.city, n.district, dist_title, n.ward, ward_title, file, row_no,
       total, coalesce(urban, 0) AS urban, coalesce(rural, 0) AS rural
FROM report_rows r JOIN named_rows n USING (source, file, row_no) JOIN counts USING (source, file, row_no)
WHERE r.city IS NOT NULL AND r.district IS NOT NULL AND r.ward NOT LIKE '%Tổng số%'
  AND total >= 0 AND coalesce(urban, 0) >= 0 AND coalesce(rural, 0) >= 0
QUALIFY row_number() OVER (
    PARTITION BY source, n.city, n.district, dist_title, n.ward, ward_title ORDER BY file DESC, row_no DESC
) = 1
