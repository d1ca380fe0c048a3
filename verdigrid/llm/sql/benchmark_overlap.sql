-- For each document, how many of its words lie in a ten-word window of a benchmark item, and which items those are.
WITH texts AS (
    SELECT row_number() OVER () AS number, doc_id, item_id, is_item, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+'
    ) AS words
    FROM (
        SELECT doc_id, text, false AS is_item FROM documents
        UNION ALL BY NAME SELECT item_id::VARCHAR AS item_id, text, true AS is_item FROM benchmark)
),
numbered AS MATERIALIZED (FROM texts),
windows AS (
    SELECT DISTINCT item_id, words[first] AS word, array_to_string(words[first:first + 9], ' ') AS phrase,
           least(len(words), 10) AS size
    FROM (SELECT *, unnest(range(1, greatest(len(words) - 8, 2))) AS first FROM numbered WHERE is_item AND len(words) > 0)
),
places AS MATERIALIZED (
    SELECT number, place, word,
           string_agg(word, ' ') OVER (PARTITION BY number ORDER BY place ROWS BETWEEN CURRENT ROW AND 9 FOLLOWING) AS ahead
    FROM (SELECT number, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM numbered WHERE NOT is_item)
),
matches AS (
    SELECT number, item_id, place, size FROM places JOIN windows ON ahead = phrase
    UNION ALL
    SELECT number, item_id, place, size
    FROM places JOIN windows USING (word)
    WHERE size < 10 AND starts_with(ahead, phrase || ' ')
),
hits AS (
    SELECT number, count(DISTINCT hit) AS n_hit, count(DISTINCT item_id) AS n_items,
           string_agg(DISTINCT item_id, ',' ORDER BY item_id) AS items
    FROM (SELECT number, item_id, unnest(range(place, place + size)) AS hit FROM matches)
    GROUP BY number
)
SELECT doc_id, len(words) AS n_words, coalesce(n_hit, 0) AS n_hit, coalesce(n_items, 0) AS n_items,
       sha256(coalesce(items, '')) AS items_sha256, hits.n_hit IS NOT NULL AS contaminated
FROM numbered LEFT JOIN hits USING (number)
WHERE NOT is_item
