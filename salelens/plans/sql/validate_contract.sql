-- Every violation of the record layout: each place whose container is there is looked up and judged.
-- uses: feed_records, record_layout
WITH places AS (
    SELECT response_id, pos, record, layout.kind, layout.presence, unnest(IF(
            contains(layout.place, '#'),
            [
                replace(layout.place, '#', i::VARCHAR)
                FOR i IN range(json_array_length(record, '$.' || split_part(layout.place, '.#', 1))::BIGINT)
            ],
            [layout.place]
        )) AS path
    FROM (SELECT *, unnest((SELECT list(record_layout) FROM record_layout)) AS layout FROM feed_records)
), found AS (
    SELECT response_id, pos, path, kind, presence, '$.' || regexp_replace(path, '\.(\d+)', '[\1]') AS selector,
        json_type(record, selector) AS type, json_extract_string(record, selector) AS text,
        CASE
            WHEN type = 'BOOLEAN' THEN (text = 'true')::DOUBLE
            WHEN regexp_full_match(text, '\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*')
                THEN coalesce(try_cast(text AS DOUBLE), 'inf')
        END AS number
    FROM places
    WHERE (selector LIKE '%]' OR json_type(record, regexp_replace(selector, '\.\w+$', '')) = 'OBJECT')
        AND NOT (path LIKE 'reference.%' AND len(json_keys(record, '$.reference')) = 0)
)
SELECT response_id, pos, path,
    CASE
        WHEN type IS NULL THEN IF(presence = 'required', 'missing', NULL)
        WHEN type = 'NULL' THEN IF(presence = 'nullable', NULL, 'type')
        WHEN kind = 'object' THEN IF(type = 'OBJECT', NULL, 'type')
        WHEN kind = 'list' THEN IF(type = 'ARRAY', NULL, 'type')
        WHEN kind IN ('text', 'time') AND type != 'VARCHAR' THEN 'type'
        WHEN kind = 'text' THEN NULL
        WHEN kind = 'time' THEN IF(
            regexp_full_match(text,
                '\d{4}-\d\d-\d\dT([01]\d|2[0-3])(:[0-5]\d){2}(\.\d{1,9})?(Z|[+-]([01]\d|2[0-3]):[0-5]\d)?')
                AND text NOT LIKE '0000%' AND try_cast(left(text, 10) AS DATE) IS NOT NULL,
            NULL, 'time')
        WHEN kind = 'flag' AND type = 'VARCHAR' THEN IF(
            lower(text) IN ('0', '1', 't', 'f', 'true', 'false', 'y', 'n', 'yes', 'no', 'on', 'off'), NULL, 'type')
        WHEN kind = 'flag' THEN IF(number IN (0, 1), NULL, 'type')
        WHEN number IS NULL OR (kind != 'f32' AND number != floor(number)) THEN 'type'
        WHEN kind = 'f32' THEN IF(abs(number) <= 3.4028235e38, NULL, 'range')
        WHEN kind = 'i32' THEN IF(number >= -(2 ** 31) AND number < 2 ** 31, NULL, 'range')
        ELSE IF(number >= 0 AND number < 2 ** try_cast(kind[2:] AS INT), NULL, 'range')
    END AS code
FROM found
WHERE code IS NOT NULL
UNION ALL
SELECT response_id, pos, '$', 'type' FROM feed_records WHERE json_type(record) != 'OBJECT'
