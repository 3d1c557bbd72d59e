-- uses: leftover_distances
SELECT *, distance = min(distance) OVER (PARTITION BY city_en, dist_en, ward_en) AS is_best
FROM leftover_distances
WHERE distance <= 2 AND distance < length(ward_en) / 2
