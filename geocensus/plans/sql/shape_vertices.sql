-- uses: all_shapes
-- Each vertex as stored (u, v), in degrees (lon, lat) and in equal-area metres (x, y).
WITH polygons AS (
    SELECT source, id, generate_subscripts(geometry, 1)::INT - 1 AS polygon_no, unnest(geometry) AS polygon
    FROM all_shapes
), rings AS (
    SELECT * EXCLUDE (polygon), generate_subscripts(polygon, 1)::INT - 1 AS ring_no, unnest(polygon) AS ring
    FROM polygons
), points AS (
    SELECT * EXCLUDE (ring), generate_subscripts(ring, 1)::INT - 1 AS vertex_no, unnest(ring) AS vertex FROM rings
), scaled AS (
    SELECT *, vertex[1] AS u, vertex[2] AS v, 1 / 298.257223563e0 AS f, f / (2 - f) AS n, sqrt(f * (2 - f)) AS e,
           0.9996e0 * 6378137 * (1 + n^2 / 4 + n^4 / 64) / (1 + n) AS radius,
           v / radius AS xi, (u - 500000) / radius AS eta,
           n / 2 - 2 * n^2 / 3 + 37 * n^3 / 96 AS b1, n^2 / 48 + n^3 / 15 AS b2, 17 * n^3 / 480 AS b3
    FROM points
), spherical AS (
    SELECT *,
           xi - b1 * sin(2 * xi) * cosh(2 * eta) - b2 * sin(4 * xi) * cosh(4 * eta)
              - b3 * sin(6 * xi) * cosh(6 * eta) AS p,
           eta - b1 * cos(2 * xi) * sinh(2 * eta) - b2 * cos(4 * xi) * sinh(4 * eta)
               - b3 * cos(6 * xi) * sinh(6 * eta) AS q,
           asin(sin(p) / cosh(q)) AS chi
    FROM scaled
), in_degrees AS (
    SELECT *,
           if(source LIKE 'national%', u, 105 + degrees(atan2(sinh(q), cos(p)))) AS lon,
           if(source LIKE 'national%', v,
              degrees(chi + (2 * n - 2 * n^2 / 3 - 2 * n^3) * sin(2 * chi)
                          + (7 * n^2 / 3 - 8 * n^3 / 5) * sin(4 * chi) + 56 * n^3 / 15 * sin(6 * chi))) AS lat,
           cos(radians(30)) / sqrt(1 - e^2 / 4) AS k0, sin(radians(lat)) AS s
    FROM spherical
)
SELECT source, id, polygon_no, ring_no, vertex_no, u, v, lon, lat,
       6378137 * k0 * radians(lon) AS x,
       6378137 * (1 - e^2) * (s / (1 - e^2 * s^2) - ln((1 - e * s) / (1 + e * s)) / (2 * e)) / (2 * k0) AS y
FROM in_degrees
