SELECT field, value, count(*) AS docs, min(confidence) AS min_confidence,
    avg(confidence) AS mean_confidence, max(confidence) AS max_confidence
FROM (
    SELECT 'source' AS field, source AS value, confidence FROM scored_archive
    UNION ALL SELECT 'sentiment', sentiment, confidence FROM scored_archive
    UNION ALL SELECT 'user_id', user_id, confidence FROM scored_archive
)
GROUP BY field, value
