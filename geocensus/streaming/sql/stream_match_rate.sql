-- uses: first_ward_links
SELECT make_timestamp(epoch_us(updated_at))::DATE AS day, coalesce(match_tier, 0) AS match_tier, count(*) AS n_updates,
       count(*) FILTER (n_candidates > 1) AS n_ambiguous,
       count(*) FILTER (epoch_us(received_at) - epoch_us(updated_at) > 86400000000) AS n_late
FROM (SELECT DISTINCT update_id, updated_at, received_at FROM store_updates)
JOIN first_ward_links ON source = 'stores' AND row_no = update_id
GROUP BY 1, 2
