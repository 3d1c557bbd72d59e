-- uses: named_rows, district_sources
WITH ages AS (
    SELECT * FROM named_rows WHERE source = 'age'
), candidates AS (
    SELECT file, row_no, dist_id, 1 AS tier FROM ages JOIN district_sources USING (city, district, dist_title)
    UNION SELECT file, row_no, dist_id, 2 FROM ages JOIN district_sources USING (city_en, dist_en, dist_title_en)
    UNION SELECT file, row_no, dist_id, 3 FROM ages JOIN district_sources USING (city, district)
    UNION SELECT file, row_no, dist_id, 4 FROM ages JOIN district_sources USING (city_en, dist_en)
)
SELECT file, row_no, dist_id, tier AS match_tier, count(dist_id) OVER (PARTITION BY file, row_no, tier) AS n_candidates
FROM ages LEFT JOIN candidates USING (file, row_no)
QUALIFY rank() OVER (PARTITION BY file, row_no ORDER BY tier) = 1
