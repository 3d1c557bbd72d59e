-- uses: report_places, named_rows
WITH wards AS (
    SELECT city_en, dist_en, dist_title_en, count(*) AS n_wards, sum(total)::BIGINT AS ward_total
    FROM report_places JOIN named_rows USING (source, file, row_no)
    WHERE source = 'population'
    GROUP BY ALL
), ages AS (
    SELECT city_en, dist_en, dist_title_en, total AS age_total
    FROM named_rows JOIN census_age USING (file, row_no)
    WHERE source = 'age' AND city_en IS NOT NULL AND dist_en IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY city_en, dist_en, dist_title_en ORDER BY file DESC, row_no DESC) = 1
)
SELECT city_en, dist_en, dist_title_en, coalesce(n_wards, 0) AS n_wards,
       ward_total, age_total, age_total - ward_total AS gap
FROM wards FULL JOIN ages USING (city_en, dist_en, dist_title_en)
