-- uses: flatten_pivot, label_parts
WITH corrected AS (
    SELECT file, row_no, c.corrected AS city, district, w.corrected AS ward,
           r.city IS NOT NULL AND district IS NOT NULL AS has_district, has_district AND r.ward IS NOT NULL AS has_ward
    FROM flatten_pivot r
    LEFT JOIN label_parts c ON c.field = 'city' AND c.label = r.city
    LEFT JOIN label_parts w ON w.field = 'ward' AND w.label = r.ward
)
SELECT file, row_no,
       if(has_district, dense_rank() OVER (PARTITION BY has_district ORDER BY city, district) - 1, NULL) AS dist_id_pop,
       if(has_ward, dense_rank() OVER (PARTITION BY has_ward ORDER BY city, district, ward) - 1, NULL) AS ward_id_pop
FROM corrected
