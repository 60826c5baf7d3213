WITH $landed,
$checked_posts
SELECT line_no, if(good, 'loaded', 'quarantined') AS status, post ->> 'id' AS id,
    post ->> 'subreddit' AS subreddit, post ->> 'title' AS title, post ->> 'selftext' AS selftext,
    (post ->> 'created_utc')::DOUBLE AS created_utc, post ->> 'author' AS author,
    (post ->> 'score')::BIGINT AS score, (post ->> 'num_comments')::BIGINT AS num_comments,
    post ->> 'url' AS url, (post ->> 'listing_rank')::INTEGER AS listing_rank,
    CASE WHEN good THEN fetched_at END AS fetched_at
FROM (SELECT *, CASE WHEN good THEN body END AS post FROM checked_posts)
