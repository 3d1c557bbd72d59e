-- uses: clean_wards
SELECT city_en, dist_en, ward_en, count(*) AS n_wards, min(ward_id) AS first_ward_id,
       count(DISTINCT ward) AS n_spellings, count(DISTINCT ward_title) AS n_titles,
       count(DISTINCT [city, district, ward, dist_title, ward_title]) = count(*) AS separable
FROM clean_wards
WHERE city_en IS NOT NULL AND dist_en IS NOT NULL AND ward_en IS NOT NULL
GROUP BY city_en, dist_en, ward_en
HAVING count(*) > 1
