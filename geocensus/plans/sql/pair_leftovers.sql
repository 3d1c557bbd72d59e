-- uses: leftover_distances, unclaimed_wards
-- Each step accepts a district's first pair and strikes out the pairs that share its name or ward.
WITH RECURSIVE queues AS (
    SELECT city_en, dist_en, list_sort(list({distance: distance, name: ward_en, id: ward_id})) AS pairs
    FROM leftover_distances SEMI JOIN unclaimed_wards USING (ward_id)
    GROUP BY city_en, dist_en
    UNION ALL
    SELECT city_en, dist_en, list_filter(pairs, lambda pair: pair.name <> pairs[1].name AND pair.id <> pairs[1].id)
    FROM queues
    WHERE len(pairs) > 0
)
SELECT city_en, dist_en, pairs[1].name AS ward_en, pairs[1].id AS ward_id, pairs[1].distance AS distance
FROM queues
WHERE len(pairs) > 0
