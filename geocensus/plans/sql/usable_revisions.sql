-- uses: named_rows
SELECT DISTINCT revision_id, n.city, n.district, dist_title, n.ward, ward_title, issued_at,
       coalesce(withdrawn, false) AS withdrawn, total, coalesce(urban, 0) AS urban, coalesce(rural, 0) AS rural
FROM census_revisions r JOIN named_rows n ON source = 'revisions' AND row_no = revision_id
WHERE r.city IS NOT NULL AND r.district IS NOT NULL AND r.ward IS NOT NULL
  AND (withdrawn OR (total >= 0 AND coalesce(urban, 0) >= 0 AND coalesce(rural, 0) >= 0))
