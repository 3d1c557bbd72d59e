-- uses: merge_revisions, named_rows, first_ward_links, atlas_shapes
WITH assigned AS (
    SELECT ward_id, total, urban, rural
    FROM merge_revisions
    JOIN (
        SELECT DISTINCT city, district, dist_title, ward, ward_title, ward_id
        FROM named_rows JOIN first_ward_links USING (source, file, row_no)
    ) USING (city, district, dist_title, ward, ward_title)
)
SELECT ward_id, count(total) AS n_places, sum(total)::BIGINT AS total, sum(urban)::BIGINT AS urban,
       sum(rural)::BIGINT AS rural, CASE WHEN area_sqm > 0 THEN sum(total) / area_sqm * 1e6 END AS density
FROM atlas_shapes LEFT JOIN assigned USING (ward_id)
GROUP BY ward_id, area_sqm
