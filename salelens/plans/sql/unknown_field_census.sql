-- The keys in the records that the layout does not name.
-- uses: feed_records, record_layout
WITH objects AS (
    SELECT response_id, pos, run_date,
        unnest(['', 'item.', 'reference.', 'item.fade.', 'item.stickers.#.', 'item.keychains.#.']) AS prefix,
        unnest([
            [record], [record -> '$.item'], [record -> '$.reference'], [record -> '$.item.fade'],
            record -> '$.item.stickers[*]', record -> '$.item.keychains[*]'
        ]) AS found
    FROM feed_records
)
SELECT IF(prefix = '', '$', rtrim(prefix, '.#')) AS parent, field, count(DISTINCT (response_id, pos)) AS n_records,
    min(run_date) AS first_run_date, max(run_date) AS last_run_date
FROM (SELECT *, unnest(flatten([coalesce(json_keys(object), []) FOR object IN found])) AS field FROM objects)
WHERE contains(field, '.') OR prefix || field NOT IN (SELECT place FROM record_layout)
GROUP BY ALL
