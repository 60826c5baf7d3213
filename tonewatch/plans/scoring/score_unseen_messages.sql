WITH $scored_log
SELECT id, seq, source, sentiment, confidence
FROM by_lexicon
WHERE NOT rejected AND id IS NOT NULL
    AND id NOT IN (SELECT id FROM scored_archive WHERE id IS NOT NULL)
QUALIFY seq = min(seq) OVER (PARTITION BY id)
