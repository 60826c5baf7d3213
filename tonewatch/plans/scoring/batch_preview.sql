WITH $scored_log
SELECT time_bucket(INTERVAL 15 MINUTE, arrived_at) AS batch_start,
    row_number() OVER (PARTITION BY batch_start ORDER BY seq)::INTEGER AS place, seq,
    CASE sentiment WHEN 'positive' THEN '😊' WHEN 'negative' THEN '😞' ELSE '😐' END
        || ' ' || left(coalesce(id, ''), 25) || '... → ' || upper(sentiment)
        || ' (' || round(confidence::DECIMAL(18, 12), 2)::VARCHAR || ')' AS headline,
    left(coalesce(text, ''), 60) || '...' AS excerpt
FROM by_lexicon WHERE NOT rejected
QUALIFY place <= 3
