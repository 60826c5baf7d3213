WITH $decoded,
objects AS (
    SELECT source, message, count(*) OVER (PARTITION BY source) AS total
    FROM decoded WHERE NOT malformed
),
entries AS (
    SELECT source, total, unnest(json_keys(message)) AS json_key,
        unnest(json_type(message, '$.*')) AS kind
    FROM objects
)
SELECT source, json_key,
    CASE WHEN kind = 'VARCHAR' THEN 'string' WHEN kind IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN 'number'
        ELSE lower(kind) END AS json_type,
    count(*) AS records, count(*) / any_value(total) AS share,
    json_key IN ('id', 'text', 'source', 'timestamp', 'user_id') AS in_schema
FROM entries
GROUP BY 1, 2, 3
