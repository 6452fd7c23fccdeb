-- Every item's prices against the appraisal, given at least three appraised sales.
-- uses: derived_sales
SELECT market_hash_name, paint_index, count(*) AS n_sales, min(ratio_c) AS min_ratio, median(ratio_c) AS median_ratio,
    max(ratio_c) AS max_ratio, max_ratio / nullif(median_ratio, 0) AS max_to_median,
    coalesce(max_to_median > 5, false) AS use_log
FROM derived_sales
WHERE ref_predicted_price != 0
GROUP BY market_hash_name, paint_index
HAVING count(*) >= 3
