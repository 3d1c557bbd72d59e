-- uses: locate_stores, current_stores
SELECT ward_id, chain, count(*) AS n_stores FROM locate_stores JOIN current_stores USING (store_id) GROUP BY ALL
