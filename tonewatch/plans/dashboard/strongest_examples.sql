WITH $current_archive
SELECT date_trunc('week', "timestamp")::DATE AS week, source, sentiment,
    row_number() OVER (
        PARTITION BY week, source, sentiment ORDER BY confidence DESC, doc_no
    )::INTEGER AS rank,
    doc_no, id, text, confidence
FROM current_archive
WHERE id IS NOT NULL AND sentiment IN ('positive', 'negative') AND "timestamp" IS NOT NULL
QUALIFY rank <= 5
