-- uses: shape_measures
WITH authalic AS (
    SELECT *, (2 - 1 / 298.257223563e0) / 298.257223563e0 AS e2, sqrt(e2) AS e,
           cos(radians(30)) / sqrt(1 - e2 / 4) AS k0,
           asin(2 * k0 * centre_y / (6378137 * (1 + (1 - e2) * atanh(e) / e))) AS beta
    FROM shape_measures
)
SELECT source, id, degrees(centre_x / (6378137 * k0)) AS lon,
       degrees(beta + (e2 / 3 + 31 * e2^2 / 180 + 517 * e2^3 / 5040) * sin(2 * beta)
                    + (23 * e2^2 / 360 + 251 * e2^3 / 3780) * sin(4 * beta) + 761 * e2^3 / 45360 * sin(6 * beta)) AS lat
FROM authalic
