-- uses: ward_store_distances, current_stores
WITH reached AS (
    SELECT store_id, total, total / count(*) OVER (PARTITION BY ward_id) AS part
    FROM ward_store_distances
    WHERE distance_m <= 2000 AND total IS NOT NULL
)
SELECT store_id, chain, count(total) AS n_wards, coalesce(sum(total), 0)::BIGINT AS residents,
       coalesce(sum(part), 0) AS customers
FROM current_stores LEFT JOIN reached USING (store_id)
WHERE active
GROUP BY ALL
