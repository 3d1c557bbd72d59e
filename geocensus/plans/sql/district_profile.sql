-- uses: clean_districts, ward_atlas, report_places, first_ward_links, district_age_rows, young_counts
WITH people AS (
    SELECT dist_id, count(*) AS n_wards, sum(total)::BIGINT AS total FROM ward_atlas GROUP BY dist_id
), homes AS (
    SELECT dist_id, sum(p.total)::BIGINT AS households
    FROM report_places p JOIN first_ward_links USING (source, file, row_no) JOIN ward_atlas USING (ward_id)
    WHERE source = 'households'
    GROUP BY dist_id
)
SELECT dist_id, coalesce(n_wards, 0) AS n_wards, total, total_15_34, households,
       total_15_34 / nullif(total, 0) AS young_share, total / nullif(households, 0) AS persons_per_household
FROM clean_districts
LEFT JOIN people USING (dist_id)
LEFT JOIN homes USING (dist_id)
LEFT JOIN (district_age_rows JOIN young_counts USING (file, row_no)) USING (dist_id)
