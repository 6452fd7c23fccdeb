-- Depth, price spread and price against appraisal of each response's valid records.
-- uses: typed_records
SELECT response_id, count(*) AS n_sales, min(price / 100) AS min_usd, median(price / 100) AS median_usd,
    max(price / 100) AS max_usd, max_usd / nullif(median_usd, 0) AS max_to_median, min(sold_at) AS first_sold_at,
    max(sold_at) AS last_sold_at, count(ratio) AS n_ratios, IF(n_ratios >= 3, min(ratio), NULL) AS min_ratio,
    IF(n_ratios >= 3, median(ratio), NULL) AS median_ratio, IF(n_ratios >= 3, max(ratio), NULL) AS max_ratio
FROM (SELECT *, price / nullif(ref_predicted_price, 0) AS ratio FROM typed_records)
GROUP BY response_id
