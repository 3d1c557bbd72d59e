WITH texts AS (SELECT doc_id, coalesce(lang, '') AS part, coalesce(text, '') AS text FROM documents),
worded AS (
    SELECT *, regexp_extract_all(text, '[^\x20\x09-\x0D]+') AS words, min(doc_id) OVER (PARTITION BY text) AS first_id
    FROM texts),
judged AS (
    SELECT part,
           if(len(words) < 200, 'A', '')
           || if(100 * len(list_distinct(words)) < 50 * len(words), 'B', '')
           || if(100 * len(regexp_extract_all(text, '[A-Z]')) > 3 * length(text), 'C', '')
           || if(regexp_matches(text, '[#$%&*|]'), 'D', '')
           || if(first_id < doc_id, 'E', '') AS fails,
           doc_id IN (SELECT doc_id FROM labels WHERE quality = 1) AS good,
           doc_id IN (SELECT doc_id FROM labels WHERE toxic = 1) AS toxic
    FROM worded),
letters AS (SELECT unnest(['A', 'B', 'C', 'D', 'E']) AS x),
steps AS (
    SELECT a.x || b.x || c.x || d.x || e.x AS filter_order, step::INT AS step, filter_order[step] AS letter
    FROM letters a, letters b, letters c, letters d, letters e, range(1, 6) AS numbers(step)
    WHERE len(list_distinct([a.x, b.x, c.x, d.x, e.x])) = 5),
fates AS (
    SELECT *, coalesce([i FOR i IN range(1, 6) IF contains(fails, filter_order[i])][1], 6) AS removed_at
    FROM (SELECT *, count(*) AS n FROM judged GROUP BY ALL), steps),
counted AS (
    SELECT part, filter_order, step, letter,
           sum(if(removed_at > step, n, 0))::BIGINT AS kept,
           sum(if(removed_at = step, n, 0))::BIGINT AS removed,
           sum(if(removed_at < step AND contains(fails, letter), n, 0))::BIGINT AS redundant,
           sum(if(fails = letter, n, 0))::BIGINT AS unique_fails,
           sum(if(removed_at = step AND good, n, 0))::BIGINT AS good_lost,
           sum(if(removed_at = step AND toxic, n, 0))::BIGINT AS toxic_lost
    FROM fates GROUP BY ALL)
SELECT * EXCLUDE (letter), (sum(removed) OVER (PARTITION BY part, letter))::BIGINT AS shapley FROM counted
