WITH $scored_log
SELECT seq, id, left(coalesce(text, ''), 500) AS text, source, "timestamp", user_id,
    sentiment, confidence
FROM by_lexicon WHERE NOT rejected
