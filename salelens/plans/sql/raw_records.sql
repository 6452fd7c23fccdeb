-- Every record with its type, id and time. The JSON text in raw can be spelled in other ways.
-- uses: feed_records, json_type_names
SELECT response_id, pos, names.json_type,
    IF(json_type(record, '$.id') = 'VARCHAR', record ->> '$.id', NULL) AS sale_id,
    IF(json_type(record, '$.sold_at') = 'VARCHAR', record ->> '$.sold_at', NULL) AS sold_at_text,
    record::VARCHAR AS raw
FROM feed_records JOIN json_type_names AS names ON engine_type = json_type(record)
