-- The keys and value types in the current sales' pattern JSON.
-- uses: sales_latest, json_type_names
SELECT entry.key AS field, names.json_type, count(*) AS n_sales,
    min(try_cast(entry.value AS DOUBLE)) FILTER (names.json_type = 'number') AS min_value,
    max(try_cast(entry.value AS DOUBLE)) FILTER (names.json_type = 'number') AS max_value
FROM (SELECT try_cast(blue_gem AS JSON) AS document FROM sales_latest), json_each(document) AS entry
JOIN json_type_names AS names ON names.engine_type = entry.type
WHERE json_type(document) = 'OBJECT'
GROUP BY ALL
UNION ALL
SELECT '$', 'not_object', count(*), NULL, NULL
FROM sales_latest
WHERE blue_gem IS NOT NULL AND json_type(try_cast(blue_gem AS JSON)) IS DISTINCT FROM 'OBJECT'
HAVING count(*) > 0
