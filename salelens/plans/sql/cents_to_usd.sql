-- The prices of each current sale in dollars.
-- uses: sales_latest
SELECT market_hash_name, paint_index, id, price / 100 AS price_usd, ref_base_price / 100 AS ref_base_price_usd,
    ref_predicted_price / 100 AS ref_predicted_price_usd
FROM sales_latest
