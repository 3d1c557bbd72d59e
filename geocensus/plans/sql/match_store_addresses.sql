-- uses: current_stores, locate_stores, ward_links
SELECT store_id, min(m.ward_id) AS ward_id, match_tier, n_candidates, l.ward_id AS located_ward_id,
       bool_or(m.ward_id = l.ward_id) AS agrees
FROM current_stores
JOIN ward_links m ON source = 'stores' AND row_no = update_id
LEFT JOIN locate_stores l USING (store_id)
GROUP BY store_id, match_tier, n_candidates, l.ward_id
