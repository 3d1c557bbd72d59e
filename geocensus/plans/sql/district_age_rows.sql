-- uses: match_districts
SELECT dist_id, file, row_no
FROM match_districts
WHERE n_candidates = 1
QUALIFY row_number() OVER (PARTITION BY dist_id ORDER BY file DESC, row_no DESC) = 1
