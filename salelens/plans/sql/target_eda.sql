-- The table that the report on the price ratios returns.
-- uses: distribution_stats
SELECT * FROM distribution_stats
