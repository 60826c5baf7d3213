WITH $scored_log
SELECT seq, id, source, raw_timestamp, sentiment, confidence,
    'timestamp is not an ISO 8601 date and time' AS reason
FROM by_lexicon WHERE rejected
