-- The same extract as the standard SQL text gives.
-- uses: sales_sql
SELECT * FROM sales_sql
