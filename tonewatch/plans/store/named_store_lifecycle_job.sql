WITH $archive,
staged AS (
    SELECT *, unnest(['loaded', 'compacted']) AS stage
    FROM archive WHERE "timestamp" < TIMESTAMP '2024-01-29'
    UNION ALL
    SELECT *, 'appended' FROM archive
    UNION ALL
    SELECT *, unnest(['erased', 'resent'])
    FROM archive
    WHERE (
        "timestamp" < TIMESTAMP '2024-01-08'
        OR user_id = 'wirefeed_bot'
        OR id IN (SELECT id FROM archive WHERE user_id = 'wirefeed_bot')
    ) IS NOT TRUE
)
SELECT stage, source, sentiment, count(*) AS docs, count(DISTINCT doc_no) AS distinct_docs,
    sum(length(text))::BIGINT AS text_chars, max(doc_no) AS last_doc_no
FROM staged
GROUP BY ALL
