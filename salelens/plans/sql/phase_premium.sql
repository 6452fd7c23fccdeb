-- Each paint index against all sales of its name, for names with several.
-- uses: usable_sales
SELECT market_hash_name, paint_index, count(*) AS n, n / name_n AS share, exp(median(target_b)) AS multiplier,
    multiplier / name_multiplier AS premium
FROM usable_sales
JOIN (
    SELECT market_hash_name, count(*) AS name_n, exp(median(target_b)) AS name_multiplier
    FROM usable_sales
    GROUP BY ALL
    HAVING count(DISTINCT paint_index) >= 2
) USING (market_hash_name)
GROUP BY market_hash_name, paint_index, name_n, name_multiplier
