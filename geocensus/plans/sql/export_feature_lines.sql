-- uses: ward_atlas
SELECT * FROM ward_atlas
