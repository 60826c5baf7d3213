WITH $decoded,
$platform_fields
SELECT seq, malformed, id, text, source, raw_timestamp AS "timestamp", user_id,
    subreddit, score, num_comments, url, query, like_count
FROM platform_fields
