WITH $archive,
unscored AS (SELECT text, source, "timestamp" FROM archive WHERE sentiment = 'error'),
$model_scored,
corrected AS (
    SELECT "timestamp", source, sentiment, confidence, sentiment <> 'error' AS mended FROM by_model
    UNION ALL
    SELECT "timestamp", source, sentiment, confidence, false FROM archive WHERE sentiment <> 'error'
)
SELECT "timestamp"::DATE AS day, source, sentiment, count(*) AS docs,
    avg(confidence) AS mean_confidence, count(*) FILTER (mended) AS recovered, docs AS rollup_docs
FROM corrected
GROUP BY day, source, sentiment
