-- uses: current_stores, covered_positions
SELECT store_id, min(c.ward_id) AS ward_id, arg_min(c.dist_id, c.ward_id) AS dist_id, count(c.ward_id) AS n_wards
FROM current_stores LEFT JOIN covered_positions c USING (lon, lat)
WHERE active
GROUP BY store_id
