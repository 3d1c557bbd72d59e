-- uses: shapefile_records
WITH shapes AS (
    SELECT path, record_no, ('0x' || words[10])::INT AS n_rings, ('0x' || words[11])::INT AS n_points,
           [('0x' || word)::INT FOR word IN words[12 : 11 + n_rings]] AS ring_starts,
           regexp_extract_all(array_to_string(words[12 + n_rings : 11 + n_rings + 4 * n_points], ''), '.{32}') AS points
    FROM shapefile_records
), vertices AS (
    SELECT path, record_no, place, len([1 FOR start IN ring_starts IF start <= place]) AS ring,
           ('0x' || point[9:16] || point[1:8])::UBIGINT::BIT::DOUBLE AS x,
           ('0x' || point[25:32] || point[17:24])::UBIGINT::BIT::DOUBLE AS y
    FROM (SELECT path, record_no, ring_starts, unnest(points) AS point, unnest(range(n_points)) AS place FROM shapes)
), edges AS (
    SELECT *, first(y) OVER around AS y0, coalesce(lead(x) OVER around, first(x) OVER around) AS next_x,
           coalesce(lead(y) OVER around, first(y) OVER around) AS next_y
    FROM vertices
    WINDOW around AS (PARTITION BY path, record_no, ring ORDER BY place)
), rings AS (
    SELECT path, record_no, ring, count(*) AS n_vertices, sum((next_x - x) * (y - y0 + (next_y - y0))) / 2 AS clockwise
    FROM edges GROUP BY ALL
), probes AS (
    SELECT path, record_no, v.ring, v.place, e.ring AS shell, count(*) FILTER (
        (e.y > v.y) <> (e.next_y > v.y) AND v.x < e.x + (e.next_x - e.x) * (v.y - e.y) / (e.next_y - e.y)) % 2 AS inside
    FROM (SELECT * FROM vertices NATURAL JOIN rings WHERE clockwise <= 0) v
    JOIN (SELECT * FROM edges NATURAL JOIN rings WHERE clockwise > 0) e USING (path, record_no)
    GROUP BY ALL
), holes AS (
    SELECT DISTINCT path, record_no, ring, true AS is_hole
    FROM probes GROUP BY path, record_no, ring, shell HAVING avg(inside) > 0.5
), measures AS (
    SELECT path, record_no, count(*) - count(is_hole) AS n_polygons, count(is_hole) AS n_holes,
           sum(n_vertices)::BIGINT AS n_vertices, sum(if(is_hole, clockwise, abs(clockwise))) AS area_sqm
    FROM rings NATURAL LEFT JOIN holes GROUP BY ALL
)
SELECT path, record_no, attributes['com_name'] AS com_name, attributes['dist_name'] AS dist_name,
       attributes['com_id'] AS com_id, attributes['dist_id'] AS dist_id,
       try_cast(attributes['pop_2019'] AS DOUBLE) AS pop_2019, coalesce(n_polygons, 0) AS n_polygons,
       coalesce(n_holes, 0) AS n_holes, coalesce(n_vertices, 0) AS n_vertices, area_sqm
FROM shapefile_records NATURAL LEFT JOIN measures
