-- uses: ward_atlas, atlas_neighbours
WITH RECURSIVE reach AS (
    SELECT ward_id, ward_id AS origin FROM ward_atlas WHERE density >= 1500
    UNION
    SELECT neighbour, origin
    FROM reach JOIN atlas_neighbours USING (ward_id)
    WHERE neighbour_density >= 1500 AND origin < neighbour
)
SELECT ward_id, cluster_id, count(*) OVER cluster AS cluster_wards, (sum(total) OVER cluster)::BIGINT AS cluster_total
FROM (SELECT ward_id, min(origin) AS cluster_id FROM reach GROUP BY ward_id) JOIN ward_atlas USING (ward_id)
WINDOW cluster AS (PARTITION BY cluster_id)
