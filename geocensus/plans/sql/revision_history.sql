-- uses: usable_revisions
SELECT revision_id, city, district, dist_title, ward, ward_title, row_number() OVER versions AS version,
       issued_at AS valid_from, lead(issued_at) OVER versions AS valid_to, withdrawn, total,
       total - lag(total) OVER versions AS total_change
FROM (SELECT * REPLACE (if(withdrawn, NULL, total) AS total) FROM usable_revisions)
WINDOW versions AS (PARTITION BY city, district, dist_title, ward, ward_title ORDER BY issued_at, revision_id)
