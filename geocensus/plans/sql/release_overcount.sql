-- uses: ward_population, census_places
SELECT city, count(*) FILTER (published) AS n_rows,
       coalesce(sum(total) FILTER (published), 0)::BIGINT AS published_total,
       count(*) FILTER (NOT published) AS n_places,
       coalesce(sum(total) FILTER (NOT published), 0)::BIGINT AS census_total,
       published_total - census_total AS excess
FROM (SELECT city, total, true AS published FROM ward_population UNION ALL SELECT city, total, false FROM census_places)
GROUP BY city
