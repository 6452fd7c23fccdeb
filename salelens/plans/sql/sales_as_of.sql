-- Totals of the current sales as they stood at each month's end.
SELECT as_of, count(*) AS n_sales, sum(price)::BIGINT AS price_sum, sum(ref_base_price)::BIGINT AS base_price_sum,
    max(sold_at) AS last_sold_at, count(*) FILTER (last_ingested_at >= as_of) AS n_superseded
FROM (
    SELECT *
    FROM (
        SELECT DISTINCT
            (date_trunc('month', _ingested_at AT TIME ZONE 'UTC') + INTERVAL 1 MONTH) AT TIME ZONE 'UTC' AS as_of
        FROM sale_versions
    )
    JOIN (
        SELECT *, max(_ingested_at) OVER (PARTITION BY market_hash_name, paint_index, id) AS last_ingested_at
        FROM sale_versions
    ) ON _ingested_at < as_of
    QUALIFY row_number() OVER (
        PARTITION BY as_of, market_hash_name, paint_index, id
        ORDER BY (_ingested_at, _snapshot_date, price, ref_base_price, ref_predicted_price, sold_at) DESC
    ) = 1
)
GROUP BY ALL
