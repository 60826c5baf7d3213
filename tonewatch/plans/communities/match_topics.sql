WITH $tweets,
$topics
SELECT query, id AS tweet_id, created_at, lang
FROM (SELECT *, $tokens AS tokens FROM latest_tweets)
JOIN topics ON len(wanted) > 0 AND list_has_all(tokens, wanted)
