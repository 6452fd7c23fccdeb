-- What is left of each document without the 50-word runs that an earlier one has.
WITH words AS (
    SELECT doc_id, unnest(found) AS word, generate_subscripts(found, 1) AS position
    FROM (SELECT doc_id, regexp_extract_all(text, '[^\x20\x09-\x0D]+') AS found FROM documents)
),
runs AS (
    SELECT *, list(word) OVER (PARTITION BY doc_id ORDER BY position ROWS BETWEEN CURRENT ROW AND 49 FOLLOWING) AS run
    FROM words
),
starts AS (SELECT *, len(run) = 50 AND min(doc_id) OVER (PARTITION BY run) < doc_id AS repeats FROM runs),
judged AS (
    SELECT *, bool_or(repeats) OVER (PARTITION BY doc_id ORDER BY position ROWS 49 PRECEDING) AS gone FROM starts
)
SELECT doc_id, count(word) AS n_words, count(word) FILTER (gone) AS n_removed,
    sha256(coalesce(string_agg(word, ' ' ORDER BY position) FILTER (NOT gone), '')) AS kept_sha256
FROM documents LEFT JOIN judged USING (doc_id)
GROUP BY doc_id
