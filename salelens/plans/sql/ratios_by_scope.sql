-- Both ratios of every priced sale, and again of those that are no apex sales.
-- uses: priced_sales, usable_sales
SELECT unnest(['ratio_b', 'ratio_c']) AS ratio, 'all' AS scope, unnest([ratio_b, ratio_c]) AS value FROM priced_sales
UNION ALL
SELECT unnest(['ratio_b', 'ratio_c']), 'no_apex', unnest([ratio_b, ratio_c]) FROM usable_sales
