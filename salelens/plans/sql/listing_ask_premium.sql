-- Each listing's daily ask against its item's last sale before that day.
-- uses: derived_sales
SELECT asks.*, sale.id AS last_sale_id, sale.sold_at AS last_sold_at, sale.price AS last_price,
    ask / sale.price AS ask_ratio
FROM (
    SELECT listing_id, _snapshot_date, market_hash_name, paint_index, last(price ORDER BY _ingested_at, price) AS ask
    FROM listing_snapshots
    GROUP BY ALL
) AS asks
LEFT JOIN derived_sales AS sale
    ON sale.market_hash_name = asks.market_hash_name AND sale.paint_index = asks.paint_index
    AND sale.price > 0 AND sale.sold_date < asks._snapshot_date
QUALIFY row_number() OVER (
    PARTITION BY listing_id, asks._snapshot_date, asks.market_hash_name, asks.paint_index
    ORDER BY sale.sold_at DESC, sale.id DESC
) = 1
