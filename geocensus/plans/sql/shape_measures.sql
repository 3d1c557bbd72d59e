-- uses: all_shapes, shape_edges
WITH crossed AS (
    SELECT *, (a.x - o.x) * (b.y - o.y) - (b.x - o.x) * (a.y - o.y) AS w FROM shape_edges
), rings AS (
    SELECT source, id, count(*) AS n, min(a.lon) AS west, min(a.lat) AS south, max(a.lon) AS east, max(a.lat) AS north,
           if(ring_no = 0, 0.5, -0.5) * abs(sum(w ORDER BY vertex_no)) AS area,
           if(ring_no = 0, 0.5, -0.5)
               * abs(sum((a.u - o.u) * (b.v - o.v) - (b.u - o.u) * (a.v - o.v) ORDER BY vertex_no)) AS plane,
           sum(sqrt((b.u - a.u)^2 + (b.v - a.v)^2)) AS around,
           min(o.x) + sum(w * (a.x + b.x - 2 * o.x)) / nullif(3 * sum(w), 0) AS cx,
           min(o.y) + sum(w * (a.y + b.y - 2 * o.y)) / nullif(3 * sum(w), 0) AS cy
    FROM crossed
    GROUP BY source, id, polygon_no, ring_no
)
SELECT source, id, coalesce(sum(n), 0)::BIGINT AS n_vertices,
       min(west) AS min_lon, min(south) AS min_lat, max(east) AS max_lon, max(north) AS max_lat,
       coalesce(sum(area ORDER BY area), if_empty) AS area_sqm,
       coalesce(sum(plane ORDER BY plane), if_empty) AS plane_sqm,
       coalesce(sum(around), if_empty) AS perimeter_m,
       CASE WHEN area_sqm > 0 THEN sum(area * cx) / area_sqm END AS centre_x,
       CASE WHEN area_sqm > 0 THEN sum(area * cy) / area_sqm END AS centre_y
FROM (SELECT source, id, if(geometry IS NULL, NULL, 0) AS if_empty FROM all_shapes) LEFT JOIN rings USING (source, id)
GROUP BY source, id, if_empty
