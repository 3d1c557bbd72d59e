SELECT 'national_districts' AS source, gid_2 AS id, geometry FROM national_districts
UNION ALL SELECT 'national_wards', gid_3, geometry FROM national_wards
UNION ALL SELECT 'survey_districts', fid::VARCHAR, geometry FROM survey_districts
UNION ALL SELECT 'survey_wards', fid::VARCHAR, geometry FROM survey_wards
