-- Each post once per poll, with its text and its place in its listing, and each post's last row.
all_posts AS (
    SELECT * REPLACE (make_timestamp(epoch_us(fetched_at)) AS fetched_at),
        title || if(coalesce(selftext, '') = '', '', ' ' || selftext) AS text,
        make_timestamp(round(created_utc * 1e6)::BIGINT) AS created_at
    FROM forum_posts
),
posts AS (
    SELECT *, row_number() OVER (PARTITION BY fetched_at, subreddit ORDER BY listing_rank, id) AS place
    FROM (SELECT DISTINCT * FROM all_posts)
),
latest_posts AS (
    SELECT * FROM posts QUALIFY fetched_at = max(fetched_at) OVER (PARTITION BY id)
)
