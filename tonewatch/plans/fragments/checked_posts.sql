checked_posts AS (
    SELECT line_no, file_name, fetched_at, body, coalesce(
        fetched_at IS NOT NULL
        AND list_bool_and([
            coalesce(json_type(body, key), '') = 'VARCHAR' FOR key IN ['id', 'subreddit', 'title']
        ])
        AND json_type(body, 'created_utc') IN ('BIGINT', 'UBIGINT', 'DOUBLE')
        AND list_bool_and([
            coalesce(json_type(body, key), 'NULL') IN ('VARCHAR', 'NULL')
            FOR key IN ['selftext', 'author', 'url']
        ])
        AND list_bool_and([
            coalesce(json_type(body, key), 'NULL') IN ('BIGINT', 'UBIGINT', 'NULL')
            FOR key IN ['score', 'num_comments', 'listing_rank']
        ]), false) AS good
    FROM landed WHERE feed = 'posts'
)
