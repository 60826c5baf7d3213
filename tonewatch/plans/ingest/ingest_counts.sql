WITH $forum_messages,
$tweet_messages
SELECT source, count(*) AS messages
FROM (SELECT source FROM forum_messages UNION ALL SELECT source FROM tweet_messages)
GROUP BY source
