$posts,
monitored_posts AS (
    SELECT * FROM posts WHERE subreddit IN ('technology', 'worldnews', 'AskReddit', 'movies', 'gaming')
),
forum_messages AS (
    SELECT fetched_at, 'reddit_' || id AS id, left(text, 1000) AS text, 'reddit' AS source, subreddit,
        replace(strftime(created_at, '%Y-%m-%dT%H:%M:%S.%f'), '.000000', '') AS "timestamp",
        coalesce(nullif(author, ''), 'deleted') AS user_id, score, num_comments, url
    FROM monitored_posts
    WHERE place <= 10 AND $long_enough
)
