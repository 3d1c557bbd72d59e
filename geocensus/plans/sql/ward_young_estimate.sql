-- uses: ward_atlas, district_age_rows, unpivot_age
WITH shares AS (
    SELECT dist_id, settlement,
           sum(greatest(persons, 0)) FILTER (age_from BETWEEN 15 AND 30) / nullif(sum(greatest(persons, 0)), 0) AS part
    FROM district_age_rows JOIN unpivot_age USING (file, row_no)
    GROUP BY ALL
)
SELECT ward_id, w.dist_id, total, urban * coalesce(u.part, r.part) + rural * coalesce(r.part, u.part) AS young,
       CASE WHEN area_sqm > 0 THEN young / area_sqm * 1e6 END AS young_density
FROM ward_atlas w
LEFT JOIN shares u ON u.dist_id = w.dist_id AND u.settlement = 'urban'
LEFT JOIN shares r ON r.dist_id = w.dist_id AND r.settlement = 'rural'
