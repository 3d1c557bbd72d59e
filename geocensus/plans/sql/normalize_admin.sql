-- uses: named_rows
SELECT * EXCLUDE (source) FROM named_rows WHERE source = 'population'
