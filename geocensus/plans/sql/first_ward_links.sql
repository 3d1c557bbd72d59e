-- uses: ward_links
SELECT source, file, row_no, min(ward_id) AS ward_id, match_tier, n_candidates FROM ward_links GROUP BY ALL
