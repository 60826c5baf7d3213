$tweets,
$topics,
poll_tweets AS (
    SELECT *, $tokens AS tokens FROM all_tweets
    QUALIFY row_number() OVER (PARTITION BY fetched_at, id ORDER BY page_no DESC, position DESC) = 1
),
topic_tweets AS (
    SELECT *, row_number() OVER (
        PARTITION BY fetched_at, query ORDER BY created_at DESC NULLS LAST, id DESC
    ) AS place
    FROM poll_tweets JOIN topics ON len(wanted) > 0 AND list_has_all(tokens, wanted)
    WHERE is_default AND lang = 'en' AND NOT is_retweet
),
tweet_messages AS (
    SELECT fetched_at, query, 'twitter_' || id AS id, text, 'twitter' AS source,
        replace(strftime(coalesce(created_at, fetched_at), '%Y-%m-%dT%H:%M:%S.%f'), '.000000', '')
            || if(created_at IS NULL, '', '+00:00') AS "timestamp",
        coalesce(nullif(author_id, 0)::VARCHAR, 'unknown') AS user_id,
        coalesce([
            entry.key || '=' || entry.value
            FOR entry IN list_sort(map_entries(public_metrics)) IF entry.value IS NOT NULL
        ], []) AS metrics
    FROM topic_tweets
    WHERE place <= 10 AND $long_enough
)
