-- How many valid records of each weapon type fill each optional block.
-- uses: typed_records
SELECT def_index, count(*) AS n_records, count(ref_base_price) AS n_reference,
    count(ref_float_factor) AS n_float_factor, count(*) FILTER (len(stickers) > 0) AS n_with_stickers,
    count(*) FILTER (n_keychains > 0) AS n_with_keychains, count(fade_type) AS n_fade, count(blue_gem) AS n_blue_gem,
    sum(len(stickers))::BIGINT AS n_stickers, sum(n_priced_stickers)::BIGINT AS n_priced_stickers
FROM typed_records
GROUP BY ALL
