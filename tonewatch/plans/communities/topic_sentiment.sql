WITH $tweets,
$topics,
unscored AS (SELECT *, $tokens AS tokens FROM latest_tweets WHERE lang = 'en' AND NOT is_retweet),
$lexicon_scored,
matches AS (
    SELECT query, id, sentiment, like_count
    FROM by_lexicon JOIN topics ON len(wanted) > 0 AND list_has_all(tokens, wanted)
)
SELECT query, count(id) AS tweets, count(*) FILTER (sentiment = 'positive') AS positive,
    count(*) FILTER (sentiment = 'negative') AS negative,
    coalesce(sum(like_count), 0)::BIGINT AS likes, (positive - negative) / nullif(tweets, 0) AS net,
    tweets / nullif((SELECT count(DISTINCT id) FROM matches), 0) AS share_of_voice
FROM topics LEFT JOIN matches USING (query)
GROUP BY query
