-- The usable sales with their side of the 80/20 split by time.
-- uses: usable_sales
SELECT *, IF(sold_at < (
        SELECT sold_at
        FROM usable_sales
        QUALIFY row_number() OVER (ORDER BY sold_at) - 1 = floor(count(*) OVER () * (1 - 0.2::DOUBLE))
    ), 'train', 'test') AS side
FROM usable_sales
