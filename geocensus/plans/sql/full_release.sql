-- uses: district_boundaries, ward_boundaries, ward_population, district_young_population, ward_households
SELECT 'district_boundaries' AS output, count(*) AS n_rows, count(DISTINCT dist_id) AS n_ids,
       count(*) - count(dist_id) AS n_unmatched
FROM district_boundaries
UNION ALL
SELECT 'ward_boundaries', count(*), count(DISTINCT ward_id), count(*) - count(ward_id) FROM ward_boundaries
UNION ALL
SELECT 'ward_population', count(*), count(DISTINCT ward_id), count(*) - count(ward_id) FROM ward_population
UNION ALL
SELECT 'district_young_population', count(*), count(DISTINCT dist_id), count(*) - count(dist_id)
FROM district_young_population
UNION ALL
SELECT 'ward_households', count(*), count(DISTINCT ward_id), count(*) - count(ward_id) FROM ward_households
