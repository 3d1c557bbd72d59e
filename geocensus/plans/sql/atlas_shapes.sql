-- uses: ward_sources, shape_measures
SELECT ward_id, dist_id, city, area_sqm, source, id
FROM ward_sources JOIN shape_measures USING (source, id)
QUALIFY row_number() OVER (PARTITION BY ward_id ORDER BY area_sqm DESC NULLS LAST, try_cast(id AS BIGINT)) = 1
