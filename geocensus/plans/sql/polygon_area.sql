-- uses: shape_measures
SELECT fid, plane_sqm AS area_sqm, perimeter_m,
       CASE WHEN shape_area > 0 AND NOT isnan(shape_area) THEN plane_sqm / shape_area END AS area_ratio
FROM survey_wards JOIN shape_measures ON source = 'survey_wards' AND id = fid::VARCHAR
