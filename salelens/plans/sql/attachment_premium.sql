-- Every sticker and keychain with its use, its latest price and the premium of its sales.
-- uses: usable_sales
WITH applied AS (
    SELECT 'sticker' AS kind, s.sticker_id AS attachment_id, s.name, s.ref_price, _ingested_at, target_c,
        market_hash_name, paint_index, id
    FROM (SELECT *, unnest(stickers) AS s FROM usable_sales)
    UNION ALL
    SELECT 'keychain', keychain_id, keychain_name, keychain_ref_price, _ingested_at, target_c,
        market_hash_name, paint_index, id
    FROM usable_sales
), carried AS (
    SELECT kind, attachment_id, count(*) AS n_sales, exp(median(target_c)) AS multiplier
    FROM (SELECT DISTINCT kind, attachment_id, market_hash_name, paint_index, id, target_c FROM applied)
    GROUP BY ALL
)
SELECT kind, attachment_id, min(name) AS name, count(*) AS n_applied, n_sales,
    last(ref_price ORDER BY _ingested_at, ref_price) FILTER (ref_price > 0) AS latest_ref_price, multiplier
FROM applied JOIN carried USING (kind, attachment_id)
GROUP BY ALL
