-- Every element of every successful response's array, as JSON.
SELECT response_id, run_date, fetched_at, market_hash_name AS asked_name, (unnest(range(len(records))))::INT AS pos,
    unnest([coalesce(element, 'null'::JSON) FOR element IN records]) AS record
FROM (SELECT *, try_cast(body AS JSON) -> '$[*]' AS records FROM sale_responses WHERE http_status = 200)
