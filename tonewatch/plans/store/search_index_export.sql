WITH $scored_log
SELECT seq, 'indexed' AS status, 1::BIGINT AS copies, id, sentiment, confidence
FROM by_lexicon WHERE NOT rejected
UNION ALL
SELECT seq, 'refused', 0, NULL, NULL, NULL FROM by_lexicon WHERE rejected
