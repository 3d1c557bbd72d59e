-- uses: atlas_shapes, report_places, first_ward_links
WITH assigned AS (
    SELECT ward_id, total, urban, rural
    FROM report_places JOIN first_ward_links USING (source, file, row_no)
    WHERE source = 'population'
)
SELECT ward_id, dist_id, city, area_sqm, count(total) AS n_places, sum(total)::BIGINT AS total,
       sum(urban)::BIGINT AS urban, sum(rural)::BIGINT AS rural,
       CASE WHEN area_sqm > 0 THEN sum(total) / area_sqm * 1e6 END AS density
FROM atlas_shapes LEFT JOIN assigned USING (ward_id)
GROUP BY ward_id, dist_id, city, area_sqm
