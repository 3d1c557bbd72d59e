-- uses: clean_wards, survey_keys, shape_measures
WITH records AS (
    SELECT *, 'HồChíMinh' AS city
    FROM survey_keys JOIN shape_measures ON source = 'survey_wards' AND id = fid::VARCHAR
    WHERE layer = 'ward' AND plane_sqm > 0
)
SELECT ward_id, dist_id, city, if(fid IS NULL, 'national', 'survey') AS source, fid,
       coalesce(r.area_sqm, own.area_sqm) AS area_sqm
FROM clean_wards
LEFT JOIN records r USING (city, dist_en, ward_en)
JOIN shape_measures own ON own.source = 'national_wards' AND own.id = ward_id
QUALIFY row_number() OVER (PARTITION BY ward_id ORDER BY r.plane_sqm DESC, fid) = 1
