-- The current sales of March to May 2026.
-- uses: sales_latest
SELECT *, strftime(sold_at AT TIME ZONE 'UTC', '%Y%m')::INT AS sold_month
FROM sales_latest
WHERE sold_month BETWEEN 202603 AND 202605
