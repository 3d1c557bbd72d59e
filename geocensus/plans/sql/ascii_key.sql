SELECT label, lower(translate(strip_accents(label), 'ĐđÐð ' || chr(160), 'dddd')) AS folded, count(*) AS n_cells
FROM (SELECT unnest([city, district, ward]) AS label FROM census_population UNION ALL SELECT name_3 FROM national_wards)
WHERE label IS NOT NULL
GROUP BY label
