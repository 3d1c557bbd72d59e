-- uses: atlas_shapes, shape_centres, ward_atlas
WITH versions AS (
    SELECT store_id, updated_at, chain, lon, lat,
           coalesce(status = 'open' AND lon BETWEEN -180 AND 180 AND lat BETWEEN -90 AND 90
                    AND NOT isnan(lon + lat) AND NOT (lon = 0 AND lat = 0), false) AS active
    FROM store_updates
    QUALIFY row_number() OVER (PARTITION BY store_id, updated_at ORDER BY update_id DESC) = 1
), spells AS (
    SELECT *, lead(updated_at) OVER store AS ended_at,
           lag(active, 1, false) OVER store AS was_active, lead(active, 1, true) OVER store AS stays_active
    FROM versions WINDOW store AS (PARTITION BY store_id ORDER BY updated_at)
    QUALIFY active
), events AS (
    SELECT *, updated_at AS changed_at, 'opened' AS event, epoch_us(updated_at) AS judged_at
    FROM spells WHERE NOT was_active
    UNION ALL SELECT *, ended_at, 'closed', epoch_us(ended_at) - 1 FROM spells WHERE NOT stays_active
), reached AS (
    SELECT s.*, ward_id, total
    FROM atlas_shapes JOIN shape_centres c USING (source, id) JOIN ward_atlas USING (ward_id), spells s
    WHERE density IS NOT NULL AND 2 * 6371008.8e0 * asin(sqrt(
        sin(radians(s.lat - c.lat) / 2)^2
        + cos(radians(c.lat)) * cos(radians(s.lat)) * sin(radians(s.lon - c.lon) / 2)^2
    )) <= 2000
), shares AS (
    SELECT e.store_id, changed_at, own.total / (1 + count(other.store_id)) AS part, count(other.store_id) AS n_others,
           count(*) FILTER (other.chain = e.chain) AS n_sisters
    FROM events e
    JOIN reached own USING (store_id, updated_at)
    LEFT JOIN reached other ON other.ward_id = own.ward_id AND other.store_id <> e.store_id
        AND epoch_us(other.updated_at) <= judged_at AND coalesce(epoch_us(other.ended_at) > judged_at, true)
    GROUP BY e.store_id, changed_at, own.ward_id, own.total
)
SELECT store_id, changed_at, event, chain, coalesce(sum(part), 0) AS customers,
       coalesce(sum(part) FILTER (n_others = 0), 0) AS sole,
       coalesce(sum(part * n_sisters / nullif(n_others, 0)), 0) AS own_chain,
       coalesce(sum(part * (n_others - n_sisters) / nullif(n_others, 0)), 0) AS rivals
FROM events LEFT JOIN shares USING (store_id, changed_at)
GROUP BY ALL
