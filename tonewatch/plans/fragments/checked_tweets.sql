checked_tweets AS (
    SELECT line_no, file_name, fetched_at, tweets,
        fetched_at IS NOT NULL AND coalesce(json_type(body, 'data'), 'NULL') IN ('ARRAY', 'NULL')
        AND coalesce(list_bool_and([
            coalesce(json_type(tweet, 'id'), '') IN ('BIGINT', 'UBIGINT') FOR tweet IN tweets
        ]), true) AS good
    FROM (SELECT *, json_extract(body, '$.data[*]') AS tweets FROM landed WHERE feed = 'tweets')
)
