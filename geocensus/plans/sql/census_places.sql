-- uses: report_places
SELECT * EXCLUDE (source) FROM report_places WHERE source = 'population'
