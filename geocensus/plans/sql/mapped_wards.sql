-- uses: ward_sources
SELECT DISTINCT * EXCLUDE (source, id) FROM ward_sources
