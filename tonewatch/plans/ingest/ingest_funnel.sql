WITH $forum_messages,
$tweet_messages
SELECT 'posts' AS feed, 'landed' AS stage, 1 AS step, count(*) AS remaining FROM all_posts
UNION ALL SELECT 'posts', 'distinct', 2, count(*) FROM posts
UNION ALL SELECT 'posts', 'monitored', 3, count(*) FROM monitored_posts
UNION ALL SELECT 'posts', 'top_ten', 4, count(*) FROM monitored_posts WHERE place <= 10
UNION ALL SELECT 'posts', 'long_enough', 5, count(*) FROM forum_messages
UNION ALL SELECT 'tweets', 'landed', 1, count(*) FROM all_tweets
UNION ALL SELECT 'tweets', 'distinct', 2, count(*) FROM poll_tweets
UNION ALL SELECT 'tweets', 'english_original', 3, count(*) FROM poll_tweets
    WHERE lang = 'en' AND NOT is_retweet
UNION ALL SELECT 'tweets', 'topic_matches', 4, count(*) FROM topic_tweets
UNION ALL SELECT 'tweets', 'top_ten', 5, count(*) FROM topic_tweets WHERE place <= 10
UNION ALL SELECT 'tweets', 'long_enough', 6, count(*) FROM tweet_messages
