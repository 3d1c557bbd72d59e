-- uses: ward_atlas, atlas_neighbours
WITH RECURSIVE reached(ward_id, hops, density) USING KEY (ward_id) AS (
    SELECT ward_id, 0, density FROM ward_atlas WHERE density IS NOT NULL
    UNION ALL
    SELECT neighbour, min(r.hops) + 1, avg(r.density)
    FROM reached r JOIN atlas_neighbours USING (ward_id)
    WHERE neighbour NOT IN (SELECT ward_id FROM recurring.reached)
    GROUP BY neighbour
)
SELECT ward_id, hops, reached.density FROM ward_atlas LEFT JOIN reached USING (ward_id)
