-- What becomes of each response, and the rows that it loads.
-- uses: response_status, flat_sales
SELECT response_id, run_date,
    CASE
        WHEN status != 'ok' THEN status
        WHEN response_id IN (SELECT response_id FROM validate_contract) THEN 'rejected'
        ELSE 'loaded'
    END AS outcome,
    count(pos) AS rows_inserted, coalesce(sum(price), 0)::BIGINT AS price_sum
FROM response_status LEFT JOIN flat_sales USING (response_id)
GROUP BY response_id, run_date, status
