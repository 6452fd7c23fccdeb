-- The sales that the sound records of rejected responses bring back, with what merging those did to each.
-- uses: typed_records, sales_upsert
SELECT market_hash_name, paint_index, id, count(response_id) OVER sale AS n_recovered, sold_at, price, ref_base_price,
    ref_predicted_price, _ingested_at,
    CASE
        WHEN max(stored_at) OVER sale IS NULL THEN 'inserted'
        WHEN _ingested_at > max(stored_at) OVER sale THEN 'updated'
        ELSE 'kept'
    END AS action
FROM (
    SELECT * EXCLUDE (action), _ingested_at AS stored_at FROM sales_upsert
    UNION ALL BY NAME
    SELECT * FROM typed_records SEMI JOIN validate_contract USING (response_id) WHERE ref_base_price IS NOT NULL
)
WINDOW sale AS (PARTITION BY market_hash_name, paint_index, id)
QUALIFY n_recovered > 0 AND row_number() OVER (
    sale ORDER BY _ingested_at DESC, _snapshot_date DESC, price DESC, ref_base_price DESC, ref_predicted_price DESC,
        sold_at DESC
) = 1
