-- Each sale month's rows before and after superseded versions are dropped.
-- uses: derived_sales
SELECT sold_month, rows_before, count(id) AS rows_after, coalesce(sum(price), 0)::BIGINT AS price_sum,
    coalesce(sum(n_stickers), 0)::BIGINT AS n_stickers, max(_ingested_at) AS last_ingested_at
FROM (
    SELECT strftime(sold_at AT TIME ZONE 'UTC', '%Y%m')::INT AS sold_month, count(*) AS rows_before
    FROM sale_versions
    GROUP BY ALL
)
LEFT JOIN derived_sales USING (sold_month)
GROUP BY ALL
