-- The table that the report on the features returns.
-- uses: target_correlations
SELECT * FROM target_correlations
