-- The whole log by sale month, with one load per month of runs.
SELECT strftime(sold_at AT TIME ZONE 'UTC', '%Y%m')::INT AS sold_month, count(*) AS n_rows,
    count(DISTINCT date_trunc('month', _snapshot_date)) AS n_loads,
    count(DISTINCT (market_hash_name, paint_index, id)) AS n_sales, sum(price)::BIGINT AS price_sum,
    min(sold_at) AS first_sold_at, max(sold_at) AS last_sold_at
FROM sale_versions
GROUP BY ALL
