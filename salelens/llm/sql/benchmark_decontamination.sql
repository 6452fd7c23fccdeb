-- How many of each document's words lie in a ten-word quote of a benchmark item, and of which items.
WITH texts AS (
    SELECT doc_id, item_id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+'
    ) AS words
    FROM (SELECT doc_id, text FROM documents UNION ALL BY NAME SELECT item_id::VARCHAR AS item_id, text FROM benchmark)
),
starts AS (SELECT *, generate_subscripts(words, 1) AS start FROM texts),
windows AS (
    SELECT DISTINCT item_id, words[start:start + 9] AS quote
    FROM starts
    WHERE doc_id IS NULL AND (start = 1 OR start + 9 <= len(words))
),
quotes AS (
    SELECT doc_id, start, words[start:start + unnest((SELECT list(DISTINCT len(quote)) FROM windows)) - 1] AS quote
    FROM starts
    WHERE doc_id IS NOT NULL
),
hits AS (
    SELECT doc_id, count(DISTINCT word) AS n_hit, count(DISTINCT item_id) AS n_items,
        string_agg(DISTINCT item_id, ',' ORDER BY item_id) AS items
    FROM (SELECT doc_id, item_id, start + generate_subscripts(quote, 1) AS word FROM quotes JOIN windows USING (quote))
    GROUP BY doc_id
)
SELECT doc_id, len(words) AS n_words, coalesce(n_hit, 0) AS n_hit, coalesce(n_items, 0) AS n_items,
    sha256(coalesce(items, '')) AS items_sha256, hits.n_hit IS NOT NULL AS contaminated
FROM texts LEFT JOIN hits USING (doc_id)
WHERE doc_id IS NOT NULL
