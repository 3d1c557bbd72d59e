-- uses: report_rows
SELECT file, row_no, r.city, r.district, r.ward, total, urban, rural
FROM report_rows r JOIN census_population USING (file, row_no)
WHERE source = 'population'
