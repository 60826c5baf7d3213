-- Every log record with its message's fields; "message" is null for a malformed value.
log_objects AS (
    SELECT seq, make_timestamp(epoch_us(arrived_at)) AS arrived_at,
        CASE WHEN json_valid(body) THEN
            CASE WHEN json_type(body) = 'OBJECT' THEN body::JSON END
        END AS message
    FROM (SELECT seq, arrived_at, try(decode(value)) AS body FROM stream_records)
),
decoded AS (
    SELECT *, raw_timestamp IS NOT NULL AND "timestamp" IS NULL AS rejected
    FROM (
        SELECT *, $instant AS "timestamp"
        FROM (
            SELECT *, message IS NULL AS malformed,
                message ->> 'id' AS id, message ->> 'text' AS text, message ->> 'source' AS source,
                message ->> 'timestamp' AS raw_timestamp, message ->> 'user_id' AS user_id
            FROM log_objects
        )
    )
)
