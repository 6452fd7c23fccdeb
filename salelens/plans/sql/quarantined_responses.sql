-- Each bad response's first bad record. The JSON text in raw can be spelled in other ways.
-- uses: response_status, validate_contract
SELECT response_id, pos, count(*)::INT AS n_errors,
    string_agg(path || ':' || code, ';' ORDER BY path || ':' || code) AS error, record::VARCHAR AS raw,
    n_records AS n_lost
FROM validate_contract JOIN feed_records USING (response_id, pos) JOIN response_status USING (response_id)
GROUP BY response_id, pos, raw, n_records
QUALIFY pos = min(pos) OVER (PARTITION BY response_id)
UNION ALL
SELECT response_id, NULL, 1, '$:malformed', body, 0
FROM sale_responses JOIN response_status USING (response_id)
WHERE status = 'malformed'
