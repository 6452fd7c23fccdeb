-- The JSON type behind each of DuckDB's type names.
SELECT *
FROM (VALUES
    ('OBJECT', 'object'), ('ARRAY', 'array'), ('VARCHAR', 'string'), ('BOOLEAN', 'boolean'), ('NULL', 'null'),
    ('BIGINT', 'number'), ('UBIGINT', 'number'), ('DOUBLE', 'number')
) AS names (engine_type, json_type)
