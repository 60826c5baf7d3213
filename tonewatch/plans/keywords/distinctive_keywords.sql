WITH $archive_keywords,
counts AS (
    SELECT keyword, count(*) FILTER (sentiment = 'positive') AS p,
        count(*) FILTER (sentiment = 'negative') AS n,
        (SELECT count(*) FROM archive WHERE sentiment = 'positive') AS all_p,
        (SELECT count(*) FROM archive WHERE sentiment = 'negative') AS all_n
    FROM archive_keywords GROUP BY keyword
)
SELECT keyword, p AS positive_docs, n AS negative_docs,
    ln((p + 0.5) / (all_p - p + 0.5)) - ln((n + 0.5) / (all_n - n + 0.5)) AS log_odds
FROM counts WHERE p + n >= 5
