-- uses: named_rows, first_ward_links, mapped_wards, unclaimed_wards
WITH both_sides AS (
    SELECT city_en, 'census' AS side, match_tier, n_candidates, total
    FROM named_rows JOIN first_ward_links USING (source, file, row_no) JOIN census_population USING (file, row_no)
    WHERE source = 'population'
    UNION ALL BY NAME SELECT city_en, 'map' AS side FROM mapped_wards
    UNION ALL BY NAME SELECT city_en, 'unclaimed' AS side FROM unclaimed_wards
)
SELECT city_en, count(*) FILTER (side = 'census') AS n_rows,
       count(*) FILTER (match_tier = 1) AS n_tier1, count(*) FILTER (match_tier = 2) AS n_tier2,
       count(*) FILTER (match_tier = 3) AS n_tier3, count(*) FILTER (match_tier = 4) AS n_tier4,
       count(*) FILTER (n_candidates = 0) AS n_unmatched, count(*) FILTER (n_candidates > 1) AS n_ambiguous,
       coalesce(sum(total) FILTER (n_candidates = 0), 0)::BIGINT AS unmatched_total,
       count(*) FILTER (side = 'map') AS n_wards, count(*) FILTER (side = 'unclaimed') AS n_unclaimed
FROM both_sides
GROUP BY city_en
