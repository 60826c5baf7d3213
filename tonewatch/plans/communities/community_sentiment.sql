WITH $posts,
unscored AS (SELECT * FROM latest_posts),
$lexicon_scored,
toned AS (
    SELECT *, CASE sentiment WHEN 'positive' THEN 1 WHEN 'negative' THEN -1 ELSE 0 END AS tone,
        greatest(coalesce(score, 0), 0) AS votes
    FROM by_lexicon
)
SELECT subreddit, created_at::DATE AS day, count(*) AS posts, count(*) FILTER (tone = 1) AS positive,
    count(*) FILTER (tone = -1) AS negative, count(*) FILTER (tone = 0) AS neutral,
    avg(tone) AS net, sum(tone * votes) / nullif(sum(votes), 0) AS weighted_net
FROM toned
GROUP BY subreddit, day
