WITH $archive,
$scored_log
SELECT "timestamp"::DATE AS day, source, sentiment, count(*) AS docs,
    avg(confidence) AS mean_confidence
FROM (
    SELECT "timestamp", source, sentiment, confidence FROM archive
    UNION ALL SELECT "timestamp", source, sentiment, confidence FROM by_lexicon WHERE NOT rejected
)
GROUP BY ALL
