-- Where each run's responses and records went.
-- uses: incremental_ingest
WITH responses AS (
    SELECT run_date, count(*) AS n_responses, count(*) FILTER (outcome = 'failed') AS n_failed,
        count(*) FILTER (outcome = 'malformed') AS n_malformed,
        count(*) FILTER (outcome IN ('empty', 'unavailable')) AS n_no_sales,
        count(*) FILTER (outcome = 'rejected') AS n_faulty, count(*) FILTER (outcome = 'loaded') AS n_accepted
    FROM incremental_ingest
    GROUP BY ALL
), records AS (
    SELECT feed_records.run_date, (market_hash_name, paint_index, id) AS sale,
        CASE
            WHEN id IS NULL THEN 'invalid'
            WHEN outcome = 'rejected' THEN 'lost'
            WHEN ref_base_price IS NULL THEN 'unpriced'
            ELSE 'loaded'
        END AS fate
    FROM feed_records JOIN incremental_ingest USING (response_id) LEFT JOIN typed_records USING (response_id, pos)
)
SELECT responses.*, count(fate) AS n_records, count(*) FILTER (fate = 'invalid') AS n_invalid,
    count(*) FILTER (fate = 'lost') AS n_lost, count(*) FILTER (fate = 'unpriced') AS n_unpriced,
    count(*) FILTER (fate = 'loaded') AS n_loaded, count(DISTINCT sale) FILTER (fate = 'loaded') AS n_sales
FROM responses LEFT JOIN records USING (run_date)
GROUP BY ALL
