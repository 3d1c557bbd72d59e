-- uses: census_places
WITH levels AS (
    SELECT 'district' AS level, city, district, dist_title, total, urban, rural FROM census_places
    UNION ALL SELECT 'city', city, NULL, NULL, total, urban, rural FROM census_places
    UNION ALL SELECT 'country', NULL, NULL, NULL, total, urban, rural FROM census_places
)
SELECT level, city, district, dist_title, count(*) AS n_wards, sum(total)::BIGINT AS total,
       sum(urban)::BIGINT AS urban, sum(rural)::BIGINT AS rural, sum(urban) / nullif(sum(total), 0) AS urban_share
FROM levels
GROUP BY ALL
