WITH $current_archive,
$scored_log,
changes AS (
    SELECT id, left(coalesce(text, ''), 500) AS text, source, "timestamp", user_id,
        sentiment, confidence
    FROM by_lexicon WHERE NOT rejected AND id IS NOT NULL
    QUALIFY seq = max(seq) OVER (PARTITION BY id)
)
SELECT *, if(id IN (SELECT id FROM archive WHERE id IS NOT NULL), 'updated', 'inserted') AS action
FROM changes
UNION ALL
SELECT * EXCLUDE (doc_no), 'kept'
FROM current_archive WHERE id IS NOT NULL AND id NOT IN (SELECT id FROM changes)
