-- uses: named_rows, ward_candidates
SELECT source, file, row_no, ward_id, tier AS match_tier,
       count(ward_id) OVER (PARTITION BY source, file, row_no, tier) AS n_candidates
FROM named_rows LEFT JOIN ward_candidates USING (source, file, row_no)
QUALIFY rank() OVER (PARTITION BY source, file, row_no ORDER BY tier) = 1
