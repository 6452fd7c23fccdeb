-- The listing snapshots with their column defaults and their month.
SELECT * REPLACE (
        coalesce(stickers, '[]') AS stickers, coalesce(keychains, '[]') AS keychains,
        coalesce(scm_price, 0) AS scm_price
    ),
    strftime(_snapshot_date, '%Y%m')::INT AS snapshot_month
FROM listing_snapshots
