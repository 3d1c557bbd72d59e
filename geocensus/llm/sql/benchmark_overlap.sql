WITH texts AS (
    SELECT doc_id, NULL AS item_id, true AS is_document, text FROM documents
    UNION ALL SELECT NULL, item_id::VARCHAR, false, text FROM benchmark),
worded AS (
    SELECT * EXCLUDE (text), row_number() OVER () AS text_no, regexp_extract_all(
               translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
               '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words
    FROM texts),
passages AS (
    SELECT *, list(word) OVER (PARTITION BY text_no ORDER BY place ROWS BETWEEN CURRENT ROW AND 9 FOLLOWING) AS passage
    FROM (SELECT * EXCLUDE (words), unnest(words) AS word, unnest(range(len(words))) AS place FROM worded)),
windows AS (SELECT DISTINCT item_id, passage FROM passages WHERE NOT is_document AND (place = 0 OR len(passage) = 10)),
stretches AS (
    SELECT doc_id, place, passage[1 : width] AS passage
    FROM passages, (SELECT DISTINCT len(passage) AS width FROM windows) WHERE is_document),
hits AS (
    SELECT doc_id, item_id, unnest(range(place, place + len(passage))) AS word
    FROM stretches JOIN windows USING (passage)),
found AS (
    SELECT doc_id, count(DISTINCT word) AS n_hit, count(DISTINCT item_id) AS n_items,
           string_agg(DISTINCT item_id, ',' ORDER BY item_id) AS item_ids
    FROM hits GROUP BY doc_id)
SELECT doc_id, len(words) AS n_words, coalesce(n_hit, 0) AS n_hit, coalesce(n_items, 0) AS n_items,
       sha256(coalesce(item_ids, '')) AS items_sha256, found.n_hit IS NOT NULL AS contaminated
FROM worded LEFT JOIN found USING (doc_id)
WHERE is_document
