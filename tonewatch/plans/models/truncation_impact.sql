WITH $posts,
unscored AS (SELECT id, text FROM latest_posts WHERE length(text) > 512 AND NOT $blank),
$lexicon_scored,
whole_sums AS (
    SELECT id, coalesce(sum(weight * if(tokens[place - 1] IN ('not', 'never'), -1, 1)), 0) AS s
    FROM (
        SELECT id, tokens, unnest(range(1, len(tokens) + 2)) AS place
        FROM (SELECT id, $tokens AS tokens FROM unscored)
    )
    LEFT JOIN tone_lexicon ON term = tokens[place]
    GROUP BY id
)
SELECT id, length(text)::INTEGER AS n_chars, sentiment AS cut_sentiment, confidence AS cut_confidence,
    CASE WHEN s > 1 THEN 'positive' WHEN s < -1 THEN 'negative' ELSE 'neutral' END AS full_sentiment,
    (abs(s) + 2) / (abs(s) + 4) AS full_confidence, cut_sentiment <> full_sentiment AS changed
FROM by_lexicon JOIN whole_sums USING (id)
