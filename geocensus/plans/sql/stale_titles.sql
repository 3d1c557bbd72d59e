-- uses: normalize_admin, match_wards, mapped_wards
WITH compared AS (
    SELECT unnest(['ward', 'district']) AS level, unnest([ward_id, dist_id]) AS unit_id,
           unnest([n.ward_title_en, n.dist_title_en]) AS census_title,
           unnest([w.ward_title_en, w.dist_title_en]) AS map_title
    FROM normalize_admin n JOIN match_wards USING (file, row_no) JOIN mapped_wards w USING (ward_id)
    WHERE n_candidates = 1
)
SELECT *, count(*) AS n_rows FROM compared WHERE census_title <> map_title GROUP BY ALL
