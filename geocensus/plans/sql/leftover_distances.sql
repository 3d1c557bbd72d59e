-- uses: leftover_names, mapped_wards
-- DuckDB counts edits in bytes, so each pair's characters are first renumbered into ASCII.
WITH pairs AS (
    SELECT n.*, ward_id, w.ward_en AS map_ward_en,
           array_to_string(list_distinct(string_split(w.ward_en || n.ward_en, '')), '') AS used,
           array_to_string([chr(code::INT) FOR code IN range(1, 128)], '') AS codes
    FROM leftover_names n JOIN mapped_wards w USING (city_en, dist_en)
    WHERE w.ward_en IS NOT NULL
)
SELECT * EXCLUDE (used, codes),
       levenshtein(translate(ward_en, used, codes), translate(map_ward_en, used, codes))::INT AS distance
FROM pairs
