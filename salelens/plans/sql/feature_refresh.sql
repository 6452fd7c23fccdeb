-- How the feature table changes when the landed responses are merged in.
-- uses: usable_sales, sales_upsert
SELECT market_hash_name, paint_index, id,
    CASE WHEN earlier.price IS NULL THEN 'insert' WHEN later.price IS NULL THEN 'delete' ELSE 'update' END AS action,
    earlier.target_b AS old_target_b, earlier.target_c AS old_target_c,
    ln(later.price / later.ref_base_price) AS new_target_b, ln(later.price / later.ref_predicted_price) AS new_target_c,
    later.sold_at AS new_sold_at
FROM usable_sales AS earlier
FULL JOIN (
    SELECT *
    FROM sales_upsert
    WHERE least(price, ref_base_price, ref_predicted_price) > 0
        AND price / ref_base_price <= 10 AND price / ref_predicted_price <= 10
) AS later USING (market_hash_name, paint_index, id)
WHERE earlier.price IS NULL OR later.price IS NULL OR later.action = 'updated'
