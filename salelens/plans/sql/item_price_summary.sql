-- Every item's prices in dollars.
-- uses: sales_latest
SELECT market_hash_name, paint_index, count(*) AS n_sales, min(price / 100) AS min_usd,
    median(price / 100) AS median_usd, max(price / 100) AS max_usd, max_usd / nullif(median_usd, 0) AS max_to_median,
    min(sold_at) AS first_sold_at, max(sold_at) AS last_sold_at
FROM sales_latest
GROUP BY market_hash_name, paint_index
