WITH $forum_messages,
$tweet_messages,
unscored AS (
    SELECT id, text, source FROM forum_messages
    UNION ALL SELECT id, text, source FROM tweet_messages
),
$lexicon_scored
SELECT source, sentiment, count(*) AS docs, count(DISTINCT id) AS messages,
    docs / sum(docs) OVER (PARTITION BY source) AS share, avg(confidence) AS mean_confidence
FROM by_lexicon
GROUP BY source, sentiment
