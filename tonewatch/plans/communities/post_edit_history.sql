WITH $posts,
unscored AS (
    SELECT id, fetched_at, text FROM posts
    QUALIFY text IS DISTINCT FROM lag(text) OVER (PARTITION BY id ORDER BY fetched_at)
),
$lexicon_scored
SELECT id, row_number() OVER versions::INTEGER AS version, fetched_at AS valid_from,
    lead(fetched_at) OVER versions AS valid_to, length(text)::INTEGER AS n_chars, sentiment,
    lag(sentiment) OVER versions AS previous_sentiment
FROM by_lexicon
WINDOW versions AS (PARTITION BY id ORDER BY fetched_at)
