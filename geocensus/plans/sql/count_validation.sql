-- uses: flatten_pivot
WITH same_labels AS (
    SELECT r.file, r.row_no, (o.file, o.row_no) < (r.file, r.row_no) AS is_earlier,
           [o.total, o.urban, o.rural] IS NOT DISTINCT FROM [r.total, r.urban, r.rural] AS same_counts
    FROM flatten_pivot r JOIN flatten_pivot o USING (city, district, ward)
)
SELECT file, row_no, 'no_label' AS fault FROM flatten_pivot WHERE city IS NULL OR district IS NULL OR ward IS NULL
UNION SELECT file, row_no, 'subtotal' FROM flatten_pivot WHERE ward LIKE '%Tổng số%'
UNION SELECT file, row_no, 'no_total' FROM flatten_pivot WHERE total IS NULL
UNION SELECT file, row_no, 'negative' FROM flatten_pivot WHERE total < 0 OR urban < 0 OR rural < 0
UNION SELECT file, row_no, 'bad_sum' FROM flatten_pivot WHERE total <> list_sum([0, urban, rural])
UNION SELECT file, row_no, 'repeat' FROM same_labels WHERE is_earlier AND same_counts
UNION SELECT file, row_no, 'conflict' FROM same_labels WHERE NOT same_counts
