-- What becomes of each response, with the item that it asked for.
-- uses: incremental_ingest
SELECT response_id, run_date, market_hash_name, coalesce(paint_index, 0) AS paint_index, outcome, rows_inserted,
    price_sum
FROM incremental_ingest JOIN sale_responses USING (response_id, run_date)
