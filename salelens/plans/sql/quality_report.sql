-- The current sales with unusable prices.
-- uses: sales_latest
SELECT count(*) AS n_sales, count(*) FILTER (price <= 0) AS n_bad_price,
    count(*) FILTER (ref_base_price <= 0) AS n_bad_base, count(*) FILTER (ref_predicted_price <= 0) AS n_bad_predicted,
    n_bad_price / nullif(n_sales, 0) AS share_bad_price, n_bad_base / nullif(n_sales, 0) AS share_bad_base,
    n_bad_predicted / nullif(n_sales, 0) AS share_bad_predicted,
    count(*) FILTER (least(price, ref_base_price, ref_predicted_price) > 0) AS n_kept
FROM sales_latest
