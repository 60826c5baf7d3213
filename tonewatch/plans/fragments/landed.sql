-- The non-blank landed lines; "body" is null unless the line is one JSON object.
landed_objects AS (
    SELECT line_no, file_name, feed,
        CASE WHEN json_valid(text) THEN CASE WHEN json_type(text) = 'OBJECT' THEN text::JSON END END
            AS body
    FROM (SELECT line_no, file_name, feed, line AS text FROM landed_lines)
    WHERE NOT $blank
),
landed AS (
    SELECT line_no, file_name, feed, body, $instant AS fetched_at
    FROM (SELECT *, body ->> 'fetched_at' AS raw_timestamp FROM landed_objects)
)
