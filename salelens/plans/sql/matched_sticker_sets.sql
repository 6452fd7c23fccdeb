-- The premium by number of stickers and size of the largest matched set.
-- uses: usable_sales
WITH sets AS (
    SELECT n_stickers,
        greatest(1, list_max([len([o FOR o IN stickers IF o.sticker_id = s.sticker_id]) FOR s IN stickers]))::INT
            AS set_size,
        count(*) AS n, median(sticker_to_base_ratio) AS median_sticker_ratio, exp(median(target_c)) AS multiplier
    FROM usable_sales
    WHERE n_stickers > 0
    GROUP BY 1, 2
)
SELECT sets.*, sets.multiplier / mixed.multiplier AS bonus
FROM sets LEFT JOIN sets AS mixed ON mixed.n_stickers = sets.n_stickers AND mixed.set_size = 1
