-- uses: named_rows, ward_candidates
SELECT file, row_no,
       count(*) FILTER (tier = 1) AS exact_titled, count(*) FILTER (tier = 2) AS folded_titled,
       count(*) FILTER (tier = 3) AS exact_name, count(*) FILTER (tier = 4) AS folded_name
FROM named_rows LEFT JOIN ward_candidates USING (source, file, row_no)
WHERE source = 'population'
GROUP BY file, row_no
