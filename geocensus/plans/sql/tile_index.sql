-- uses: ward_sources, shape_vertices
WITH placed AS (
    SELECT ward_id, id, polygon_no, zoom,
           least(greatest(floor(2^zoom * (lon + 180) / 360), 0), 2^zoom - 1)::BIGINT AS across,
           least(greatest(floor(2^zoom * (1 - asinh(tan(radians(lat))) / pi()) / 2), 0), 2^zoom - 1)::BIGINT AS down
    FROM (SELECT *, unnest([8, 11, 14]) AS zoom FROM ward_sources) JOIN shape_vertices USING (source, id)
    WHERE ring_no = 0
), boxes AS (
    SELECT ward_id, zoom, generate_series(min(across), max(across)) AS xs, generate_series(min(down), max(down)) AS ys
    FROM placed
    GROUP BY ward_id, id, polygon_no, zoom
)
SELECT DISTINCT zoom, tile_x, unnest(ys) AS tile_y, ward_id FROM (SELECT *, unnest(xs) AS tile_x FROM boxes)
