WITH $landed,
$checked_tweets,
elements AS (
    SELECT *, tweet ->> 'created_at' AS raw_timestamp, tweet -> 'public_metrics' AS metrics
    FROM (
        SELECT line_no, fetched_at, unnest(tweets) AS tweet, generate_subscripts(tweets, 1) AS place
        FROM checked_tweets WHERE good
    )
)
SELECT line_no, (place - 1)::INTEGER AS position, 'loaded' AS status, fetched_at,
    (tweet ->> 'id')::BIGINT AS id,
    CASE WHEN json_type(tweet, 'text') = 'VARCHAR' THEN tweet ->> 'text' END AS text,
    $instant AS created_at,
    CASE WHEN json_type(tweet, 'author_id') IN ('BIGINT', 'UBIGINT')
        THEN try_cast(tweet ->> 'author_id' AS BIGINT) END AS author_id,
    CASE WHEN json_type(tweet, 'lang') = 'VARCHAR' THEN tweet ->> 'lang' END AS lang,
    CASE WHEN json_type(tweet, 'is_retweet') = 'BOOLEAN'
        THEN (tweet ->> 'is_retweet')::BOOLEAN END AS is_retweet,
    CASE WHEN json_type(metrics, 'like_count') IN ('BIGINT', 'UBIGINT')
        THEN try_cast(metrics ->> 'like_count' AS BIGINT) END AS like_count
FROM elements
UNION ALL BY NAME
SELECT line_no, 'quarantined' AS status FROM checked_tweets WHERE NOT good
