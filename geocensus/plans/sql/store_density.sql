-- uses: ward_atlas, locate_stores, current_stores
SELECT ward_id, total, density, count(store_id) AS n_stores, count(DISTINCT chain) AS n_chains,
       CASE WHEN area_sqm > 0 THEN n_stores / area_sqm * 1e6 END AS stores_per_km2,
       total / nullif(n_stores, 0) AS people_per_store
FROM ward_atlas LEFT JOIN (locate_stores JOIN current_stores USING (store_id)) USING (ward_id)
GROUP BY ward_id, total, density, area_sqm
