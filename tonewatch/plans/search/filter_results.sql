WITH $archive
SELECT * FROM archive
WHERE source IN ('reddit', 'twitter') AND sentiment = 'negative'
    AND "timestamp" >= TIMESTAMP '2024-01-08' AND "timestamp" < TIMESTAMP '2024-01-29'
    AND confidence >= 0.8 AND confidence < 0.99
