WITH $current_archive,
messages AS (SELECT * FROM current_archive WHERE user_id NOT IN ('deleted', 'unknown')),
swung AS (
    SELECT doc_no FROM messages WHERE sentiment IN ('positive', 'negative') AND "timestamp" IS NOT NULL
    QUALIFY sentiment <> lag(sentiment) OVER (PARTITION BY source, user_id ORDER BY "timestamp", doc_no)
)
SELECT source, user_id, count(*) AS messages, count(*) FILTER (sentiment = 'positive') AS positive,
    count(*) FILTER (sentiment = 'negative') AS negative,
    min("timestamp") AS first_at, max("timestamp") AS last_at,
    count(DISTINCT "timestamp"::DATE) AS active_days, count(swung.doc_no) AS swings
FROM messages LEFT JOIN swung ON swung.doc_no = messages.doc_no
GROUP BY source, user_id
