WITH $tweets,
unscored AS (SELECT * FROM latest_tweets WHERE lang = 'en' AND NOT is_retweet),
$lexicon_scored
SELECT hashtag, count(*) AS tweets, count(DISTINCT nullif(author_id, 0)) AS authors,
    count(*) FILTER (sentiment = 'positive') AS positive,
    count(*) FILTER (sentiment = 'negative') AS negative,
    coalesce(sum(like_count), 0)::BIGINT AS likes
FROM (
    SELECT *, unnest(list_distinct(regexp_extract_all(lower(text), '#([\p{L}\p{N}_]+)', 1))) AS hashtag
    FROM by_lexicon
)
GROUP BY hashtag
