WITH marked AS (
    SELECT source, sentiment, id IS NULL OR doc_no = max(doc_no) OVER (PARTITION BY id) AS is_current,
        id IS NOT NULL AND count(DISTINCT sentiment) OVER (PARTITION BY id) > 1 AS disputed
    FROM scored_archive
)
SELECT source, sentiment, count(*) AS stored_docs, count(*) FILTER (is_current) AS current_docs,
    stored_docs / sum(stored_docs) OVER (PARTITION BY source) AS stored_share,
    current_docs / nullif(sum(current_docs) OVER (PARTITION BY source), 0) AS current_share,
    count(*) FILTER (is_current AND disputed) AS relabelled
FROM marked
GROUP BY source, sentiment
