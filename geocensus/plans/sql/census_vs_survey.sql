-- uses: ward_boundaries_with_fallback, ward_atlas
SELECT ward_id, fid, total, pop_2009, pop_2019,
       CASE WHEN pop_2019 > 0 AND isfinite(pop_2019) THEN total / pop_2019 END AS census_ratio,
       CASE WHEN pop_2009 > 0 AND isfinite(pop_2009) THEN total / pop_2009 END AS growth_ratio
FROM ward_boundaries_with_fallback JOIN survey_wards USING (fid) LEFT JOIN ward_atlas USING (ward_id)
