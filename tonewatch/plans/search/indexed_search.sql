WITH documents AS (SELECT *, $tokens AS tokens FROM scored_archive),
searches AS (SELECT *, regexp_extract_all(lower(query), $token_pattern) AS wanted FROM saved_searches)
SELECT search_name, doc_no, id, d.sentiment,
    len(list_intersect(tokens, wanted))::INTEGER AS matched,
    len(list_filter(tokens, lambda token: list_contains(wanted, token))) AS occurrences
FROM searches s JOIN documents d
    ON len(wanted) > 0
    AND if(match_mode = 'and', list_has_all(tokens, wanted), list_has_any(tokens, wanted))
    AND (s.source IS NULL OR d.source = s.source)
    AND (s.sentiment IS NULL OR d.sentiment = s.sentiment)
    AND (from_ts IS NULL OR "timestamp" >= from_ts) AND (to_ts IS NULL OR "timestamp" < to_ts)
    AND (min_confidence IS NULL OR confidence >= min_confidence)
