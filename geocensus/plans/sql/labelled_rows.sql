-- uses: report_rows
-- Everything that carries census labels. For the feeds, row_no is the row's id.
SELECT * FROM report_rows
UNION SELECT 'stores', '', update_id, city, district, ward FROM store_updates
UNION SELECT 'revisions', '', revision_id, city, district, ward FROM census_revisions
