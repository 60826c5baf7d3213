WITH RECURSIVE
searches AS (
    SELECT *, list_distinct(regexp_extract_all(lower(query), $token_pattern)) AS words
    FROM (
        FROM saved_searches
        UNION ALL BY NAME
        SELECT 'Batery phnoe' AS query, 'and' AS match_mode
    )
),
searched AS (SELECT *, unnest(words) AS wanted FROM searches),
words AS (SELECT * EXCLUDE (text), unnest(list_distinct($tokens)) AS token FROM scored_archive),
-- Every way of using up both words from the left within the allowed edits.
alignments AS (
    SELECT wanted, token, 1 AS i, 1 AS j, 0 AS edits,
        CASE WHEN length(wanted) <= 2 THEN 0 WHEN length(wanted) <= 5 THEN 1 ELSE 2 END AS allowed
    FROM (SELECT DISTINCT wanted FROM searched), (SELECT DISTINCT token FROM words)
    WHERE abs(length(wanted) - length(token)) <= 2
    UNION
    SELECT wanted, token, i + di, j + dj,
        edits + (NOT (di = 1 AND dj = 1 AND wanted[i] = token[j]))::INTEGER AS spent, allowed
    FROM alignments, (VALUES (1, 1), (1, 0), (0, 1), (2, 2)) steps(di, dj)
    WHERE spent <= allowed AND i + di <= length(wanted) + 1 AND j + dj <= length(token) + 1
        AND (di < 2 OR (wanted[i] = token[j + 1] AND wanted[i + 1] = token[j]))
),
near AS (
    SELECT wanted, token, edits FROM alignments WHERE i > length(wanted) AND j > length(token)
),
matches AS (
    SELECT search_name, doc_no, id, d.sentiment, wanted, min(edits) AS edits,
        if(match_mode = 'and', len(s.words), 1) AS needed
    FROM searched s JOIN near USING (wanted) JOIN words d USING (token)
    WHERE (s.source IS NULL OR d.source = s.source)
        AND (s.sentiment IS NULL OR d.sentiment = s.sentiment)
        AND (from_ts IS NULL OR "timestamp" >= from_ts) AND (to_ts IS NULL OR "timestamp" < to_ts)
        AND (min_confidence IS NULL OR confidence >= min_confidence)
    GROUP BY ALL
)
SELECT search_name, doc_no, id, sentiment, count(*)::INTEGER AS matched,
    sum(edits)::INTEGER AS edits
FROM matches
GROUP BY search_name, doc_no, id, sentiment, needed
HAVING count(*) >= needed
