-- Each training sale's role, by its position in time.
-- uses: split_sales
SELECT market_hash_name, paint_index, id, sold_at,
    IF(row_number() OVER (ORDER BY sold_at, market_hash_name, paint_index, id) <= floor(count(*) OVER () * 0.9::DOUBLE),
        'fit', 'validation') AS role
FROM split_sales
WHERE side = 'train'
