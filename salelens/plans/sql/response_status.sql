-- Each response's status and number of records.
SELECT response_id, run_date, market_hash_name,
    CASE
        WHEN http_status IS DISTINCT FROM 200 THEN 'failed'
        WHEN document IS NULL THEN 'malformed'
        WHEN json_type(document) != 'ARRAY' THEN 'unavailable'
        WHEN json_array_length(document) = 0 THEN 'empty'
        ELSE 'ok'
    END AS status,
    IF(status = 'ok', json_array_length(document), 0)::INT AS n_records
FROM (SELECT *, try_cast(body AS JSON) AS document FROM sale_responses)
