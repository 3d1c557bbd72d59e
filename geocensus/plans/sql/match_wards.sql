-- uses: ward_links
SELECT * EXCLUDE (source) FROM ward_links WHERE source = 'population'
