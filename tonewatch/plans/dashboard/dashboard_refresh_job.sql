WITH $archive_keywords
SELECT *, docs / nullif((SELECT count(*) FROM archive), 0) AS share
FROM (
    SELECT 'total' AS panel, 'all' AS item, count(*) AS docs FROM archive
    UNION ALL SELECT 'sentiment', sentiment, count(*) FROM archive GROUP BY sentiment
    UNION ALL SELECT 'source', source, count(*) FROM archive GROUP BY source
    UNION ALL (
        SELECT 'keyword', keyword, count(*) FROM archive_keywords GROUP BY keyword
        ORDER BY count(*) DESC, keyword LIMIT 50
    )
)
