WITH documents AS (
    SELECT path, try(decode(content)::JSON) AS document FROM source_files WHERE path LIKE '%.geojson'
), features AS (
    SELECT path, generate_subscripts(listed, 1) - 1 AS feature_no, unnest(listed) AS feature
    FROM (SELECT *, document -> '$.features[*]' AS listed FROM documents)
    WHERE (document ->> 'type') = 'FeatureCollection'
), shaped AS (
    SELECT path, feature_no, feature -> 'properties' AS p,
           CASE feature ->> '$.geometry.type'
               WHEN 'Polygon' THEN [(feature -> '$.geometry.coordinates')::DOUBLE[][][]]
               WHEN 'MultiPolygon' THEN (feature -> '$.geometry.coordinates')::DOUBLE[][][][]
               ELSE []
           END AS polygons,
           flatten(flatten(polygons)) AS points
    FROM features
)
SELECT path, feature_no, p ->> 'GID_2' AS gid_2, p ->> 'GID_3' AS gid_3, p ->> 'NAME_1' AS name_1,
       p ->> 'NAME_2' AS name_2, p ->> 'NAME_3' AS name_3, p ->> 'TYPE_2' AS type_2, p ->> 'TYPE_3' AS type_3,
       len(polygons) AS n_polygons, len(flatten(polygons)) AS n_rings, len(points) AS n_vertices,
       list_min([v[1] FOR v IN points]) AS min_lon, list_min([v[2] FOR v IN points]) AS min_lat,
       list_max([v[1] FOR v IN points]) AS max_lon, list_max([v[2] FOR v IN points]) AS max_lat
FROM shaped
