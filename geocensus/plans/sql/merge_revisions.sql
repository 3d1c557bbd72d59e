-- uses: census_places, usable_revisions
WITH counting AS (
    SELECT * FROM usable_revisions
    QUALIFY row_number() OVER (
        PARTITION BY city, district, dist_title, ward, ward_title ORDER BY issued_at DESC, revision_id DESC
    ) = 1
)
SELECT city, district, dist_title, ward, ward_title, total, urban, rural, revision_id FROM counting WHERE NOT withdrawn
UNION ALL
SELECT city, district, dist_title, ward, ward_title, total, urban, rural, NULL
FROM census_places ANTI JOIN counting USING (city, district, dist_title, ward, ward_title)
