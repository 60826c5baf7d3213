WITH $archive,
fields AS (
    SELECT 'id' AS kind, id AS value, doc_no FROM archive WHERE id IS NOT NULL
    UNION ALL
    SELECT 'author', user_id, doc_no FROM archive WHERE user_id IS NOT NULL
),
counted AS (SELECT kind, value, count(*) AS docs, max(doc_no) AS last FROM fields GROUP BY ALL),
lookups AS (
    SELECT 'top_' || kind AS lookup, kind, first(value ORDER BY docs DESC, value) AS value
    FROM counted GROUP BY kind
    UNION ALL
    SELECT 'last_' || kind, kind, arg_max(value, last) FROM counted GROUP BY kind
    UNION ALL
    SELECT 'other_case', 'author', 'Wirefeed_Bot'
)
SELECT lookup, doc_no, id, text, source, "timestamp", user_id, sentiment, confidence
FROM lookups JOIN fields USING (kind, value) JOIN archive USING (doc_no)
