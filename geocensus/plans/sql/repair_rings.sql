-- uses: shape_vertices
WITH moving AS (
    SELECT * FROM shape_vertices
    WHERE source = 'national_wards'
    QUALIFY [u, v] IS DISTINCT FROM lag([u, v]) OVER (PARTITION BY id, polygon_no, ring_no ORDER BY vertex_no)
), tidy AS (
    SELECT id, polygon_no, ring_no, list([u, v] ORDER BY vertex_no) AS kept
    FROM moving
    GROUP BY id, polygon_no, ring_no
    HAVING count(DISTINCT [u, v]) >= 3
), closed AS (
    SELECT id, polygon_no, ring_no, if(kept[1] = kept[-1], kept, list_append(kept, kept[1])) AS r
    FROM tidy
    QUALIFY min(ring_no) OVER (PARTITION BY id, polygon_no) = 0
), oriented AS (
    SELECT id,
           dense_rank() OVER (PARTITION BY id ORDER BY polygon_no) - 1 AS new_polygon_no,
           row_number() OVER (PARTITION BY id, polygon_no ORDER BY ring_no) - 1 AS new_ring_no,
           list_sum([(r[i][1] - r[1][1]) * (r[i + 1][2] - r[1][2]) - (r[i + 1][1] - r[1][1]) * (r[i][2] - r[1][2])
                     FOR i IN range(1, len(r))]) AS turning,
           if(if(ring_no = 0, turning < 0, turning > 0), list_reverse(r), r) AS ring
    FROM closed
)
SELECT id AS gid_3, new_polygon_no::INT AS polygon_no, new_ring_no::INT AS ring_no,
       generate_subscripts(ring, 1)::INT - 1 AS vertex_no, unnest(ring)[1] AS lon, unnest(ring)[2] AS lat
FROM oriented
