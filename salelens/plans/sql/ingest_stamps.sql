-- The version and snapshot day of each loaded record.
-- uses: flat_sales
SELECT response_id, pos, _ingested_at, _snapshot_date FROM flat_sales
