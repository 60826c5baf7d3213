WITH $posts,
$tweets
SELECT 'reddit_' || id AS id, left(text, 1000) AS text, 'reddit' AS source, created_at AS "timestamp",
    coalesce(nullif(author, ''), 'deleted') AS user_id, fetched_at, subreddit, score, num_comments, url
FROM all_posts
UNION ALL BY NAME
SELECT 'twitter_' || id AS id, text, 'twitter' AS source,
    coalesce(created_at, fetched_at) AS "timestamp",
    coalesce(nullif(author_id, 0)::VARCHAR, 'unknown') AS user_id, fetched_at, lang, like_count
FROM all_tweets
