platform_fields AS (
    SELECT *, message ->> 'subreddit' AS subreddit, message ->> 'url' AS url,
        message ->> 'query' AS query,
        CASE WHEN json_type(message, 'score') IN ('BIGINT', 'UBIGINT')
            THEN try_cast(message ->> 'score' AS BIGINT) END AS score,
        CASE WHEN json_type(message, 'num_comments') IN ('BIGINT', 'UBIGINT')
            THEN try_cast(message ->> 'num_comments' AS BIGINT) END AS num_comments,
        CASE WHEN json_type(message, '$.metrics.like_count') IN ('BIGINT', 'UBIGINT')
            THEN try_cast(message ->> '$.metrics.like_count' AS BIGINT) END AS like_count
    FROM decoded
)
