-- uses: current_stores, ward_sources, shape_measures, shape_edges
-- The wards that cover each store's position, as recorded and with its coordinates exchanged.
WITH positions AS (
    SELECT lon, lat FROM current_stores UNION SELECT lat, lon FROM current_stores
), tested AS (
    SELECT s.lon, s.lat, ward_id, dist_id, id, polygon_no,
           (b.lon - a.lon) * (s.lat - a.lat) = (s.lon - a.lon) * (b.lat - a.lat)
               AND (s.lon - a.lon) * (s.lon - b.lon) <= 0 AND (s.lat - a.lat) * (s.lat - b.lat) <= 0 AS touches,
           (a.lat > s.lat) <> (b.lat > s.lat)
               AND s.lon < a.lon + (b.lon - a.lon) * (s.lat - a.lat) / (b.lat - a.lat) AS crosses
    FROM ward_sources
    JOIN shape_measures USING (source, id)
    JOIN positions s ON s.lon BETWEEN min_lon AND max_lon AND s.lat BETWEEN min_lat AND max_lat
    JOIN shape_edges USING (source, id)
)
SELECT DISTINCT lon, lat, ward_id, dist_id
FROM tested
GROUP BY lon, lat, ward_id, dist_id, id, polygon_no
HAVING bool_or(touches) OR count(*) FILTER (crosses) % 2 = 1
