-- The premium per wear band and sticker band, against the sum of both bands' own effects.
-- uses: usable_sales
SELECT wear_band, sticker_band, count(*) AS n, exp(avg(target_c)) AS multiplier,
    exp(min(expected)) AS expected_multiplier, multiplier / expected_multiplier AS interaction
FROM (
    SELECT *, avg(target_c) OVER (PARTITION BY wear_band) + avg(target_c) OVER (PARTITION BY sticker_band)
        - avg(target_c) OVER () AS expected
    FROM (
        SELECT target_c, least(greatest(floor(float_position_in_bucket * 5), 0), 4)::INT AS wear_band,
            CASE
                WHEN sticker_to_base_ratio <= 0 THEN 0
                WHEN sticker_to_base_ratio <= 0.1 THEN 1
                WHEN sticker_to_base_ratio <= 1 THEN 2
                WHEN sticker_to_base_ratio <= 10 THEN 3
                ELSE 4
            END AS sticker_band
        FROM usable_sales
    )
)
GROUP BY wear_band, sticker_band
