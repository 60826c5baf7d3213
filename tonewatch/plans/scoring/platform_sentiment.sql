WITH $scored_log
SELECT source, sentiment, count(*) AS docs, count(DISTINCT id) AS messages,
    docs / sum(docs) OVER (PARTITION BY source) AS share, avg(confidence) AS mean_confidence
FROM by_lexicon WHERE NOT rejected
GROUP BY source, sentiment
