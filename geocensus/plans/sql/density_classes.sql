-- uses: ward_atlas
WITH classed AS (
    SELECT ward_id, (1 + 5 * (rank() OVER (ORDER BY density) - 1) // count(*) OVER ())::INT AS density_class
    FROM ward_atlas
    WHERE density IS NOT NULL
)
SELECT ward_id, density, density_class, min(density) OVER peers AS class_min, max(density) OVER peers AS class_max
FROM ward_atlas LEFT JOIN classed USING (ward_id)
WINDOW peers AS (PARTITION BY density_class)
