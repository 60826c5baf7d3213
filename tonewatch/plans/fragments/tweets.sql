-- Every copy of a tweet that has an id, and each tweet's last copy.
all_tweets AS (
    SELECT page_no, make_timestamp(epoch_us(fetched_at)) AS fetched_at, position,
        tweet.id, tweet.text, make_timestamp(epoch_us(tweet.created_at)) AS created_at,
        tweet.author_id, tweet.public_metrics, tweet.lang, tweet.is_retweet,
        tweet.public_metrics['like_count'] AS like_count
    FROM (SELECT *, unnest(data) AS tweet, generate_subscripts(data, 1) AS position FROM tweet_pages)
    WHERE tweet.id IS NOT NULL
),
latest_tweets AS (
    SELECT * FROM all_tweets
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY fetched_at DESC, page_no DESC, position DESC) = 1
)
