-- uses: ward_store_distances
SELECT ward_id, total, best.store_id, best.chain, best.distance_m
FROM (
    SELECT ward_id, total, min({distance_m: distance_m, store_id: store_id, chain: chain}) AS best
    FROM ward_store_distances
    GROUP BY ALL
)
