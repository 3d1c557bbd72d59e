-- Each record of each whole shapefile: its attributes, and its shape as 32-bit words in hexadecimal.
WITH RECURSIVE headed AS (
    SELECT s.path, s.content AS shp, d.content AS dbf,
           2 * ('0x0' || hex(shp[25:28]))::BIGINT AS shapes_end,
           ('0x0' || hex(dbf[8:8] || dbf[7:7] || dbf[6:6] || dbf[5:5]))::BIGINT AS n_records,
           ('0x0' || hex(dbf[10:10] || dbf[9:9]))::BIGINT AS header_bytes,
           ('0x0' || hex(dbf[12:12] || dbf[11:11]))::BIGINT AS record_bytes
    FROM source_files s JOIN source_files d ON d.path = s.path[:-4] || 'dbf'
    WHERE s.path LIKE '%.shp'
), whole AS (
    SELECT * FROM headed
    WHERE shapes_end BETWEEN 100 AND octet_length(shp)
      AND header_bytes + n_records * record_bytes BETWEEN 32 AND octet_length(dbf)
), steps AS (
    SELECT path, 0::BIGINT AS record_no, NULL::BIGINT AS start, 100::BIGINT AS stop FROM whole
    UNION ALL
    SELECT path, record_no + 1, stop, stop + 8 + 2 * ('0x0' || hex(shp[stop + 5 : stop + 8]))::BIGINT
    FROM steps JOIN whole USING (path)
    WHERE stop < shapes_end
), fields AS (
    SELECT path,
           lower(decode(unhex(regexp_extract(hex(dbf[place + 1 : place + 11]) || '00', '^((?:..)*?)00', 1)))) AS name,
           ('0x0' || hex(dbf[place + 17 : place + 17]))::BIGINT AS width,
           1 + (sum(width) OVER (PARTITION BY path ORDER BY place))::BIGINT AS field_end
    FROM (SELECT path, dbf, unnest(range(32, header_bytes - 31, 32)) AS place FROM whole)
), cells AS (
    SELECT path, record_no, name, header_bytes + (record_no - 1) * record_bytes + field_end AS cell_end,
           nullif(rtrim(try(decode(dbf[cell_end - width + 1 : cell_end])), ' '), '') AS cell
    FROM steps JOIN whole USING (path) JOIN fields USING (path)
    WHERE record_no > 0
)
SELECT path, record_no, attributes,
       [w[7:8] || w[5:6] || w[3:4] || w[1:2] FOR w IN regexp_extract_all(hex(shp[start + 9 : stop]), '.{8}')] AS words
FROM steps
JOIN whole USING (path)
JOIN (SELECT path, record_no, map(list(name), list(cell)) AS attributes FROM cells GROUP BY ALL) USING (path, record_no)
QUALIFY max(record_no) OVER (PARTITION BY path) = n_records
