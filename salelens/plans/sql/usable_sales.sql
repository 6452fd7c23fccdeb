-- The priced sales without the apex ones, with both log targets.
-- uses: priced_sales
SELECT *, ln(ratio_b) AS target_b, ln(ratio_c) AS target_c FROM priced_sales WHERE ratio_b <= 10 AND ratio_c <= 10
