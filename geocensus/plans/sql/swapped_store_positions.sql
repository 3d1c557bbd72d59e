-- uses: current_stores, covered_positions
SELECT store_id, c.lon, c.lat, min(ward_id) AS ward_id
FROM (SELECT * FROM current_stores ANTI JOIN covered_positions USING (lon, lat)) s
JOIN covered_positions c ON c.lon = s.lat AND c.lat = s.lon
GROUP BY ALL
