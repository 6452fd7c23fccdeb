-- The 20 most extreme sales by each ratio.
-- uses: priced_sales
SELECT ratio,
    (row_number() OVER (PARTITION BY ratio ORDER BY value DESC, market_hash_name, paint_index, id))::INT AS rank,
    market_hash_name, paint_index, id, wear_name, float_value, ratio_b, ratio_c
FROM (SELECT *, unnest(['ratio_b', 'ratio_c']) AS ratio, unnest([ratio_b, ratio_c]) AS value FROM priced_sales)
WHERE value > 10
QUALIFY rank <= 20
