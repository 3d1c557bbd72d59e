SELECT store_id, update_id, chain, status, lon, lat, floor_sqm, updated_at,
       coalesce(status = 'open' AND lon BETWEEN -180 AND 180 AND lat BETWEEN -90 AND 90
                AND NOT isnan(lon + lat) AND NOT (lon = 0 AND lat = 0), false) AS active
FROM store_updates
QUALIFY row_number() OVER (PARTITION BY store_id ORDER BY updated_at DESC, update_id DESC) = 1
