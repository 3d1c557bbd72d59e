-- uses: ward_atlas
WITH walked AS (
    SELECT *, sum(total) OVER densest_first AS reached, sum(area_sqm) OVER densest_first AS covered,
           sum(total) OVER (PARTITION BY city) / 2 AS half
    FROM ward_atlas
    WHERE density IS NOT NULL
    WINDOW densest_first AS (PARTITION BY city ORDER BY density DESC, ward_id)
)
SELECT city, count(*) AS n_wards, sum(w.total)::BIGINT AS total, sum(w.area_sqm) AS area_sqm,
       sum(w.total) / sum(w.area_sqm) * 1e6 AS density,
       sum(w.total * w.density) / nullif(sum(w.total), 0) AS lived_density,
       arg_min(covered - w.area_sqm * (reached - half) / w.total, covered) FILTER (reached >= half AND half > 0)
           / sum(w.area_sqm) AS half_area_share
FROM walked w
GROUP BY city
