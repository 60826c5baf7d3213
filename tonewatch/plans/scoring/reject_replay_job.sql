WITH $scored_log,
rewritten AS (
    SELECT seq, replace(regexp_replace(
        raw_timestamp, '^(\d\d)/(\d\d)/(\d{4}) (\d\d:\d\d)\z', '\3-\2-\1T\4:00'
    ), ' ', 'T') AS raw_timestamp
    FROM by_lexicon WHERE rejected
),
repairs AS (SELECT seq, $instant AS repaired FROM rewritten)
SELECT seq,
    CASE WHEN NOT rejected THEN 'stored' WHEN repaired IS NULL THEN 'rejected' ELSE 'repaired' END AS status,
    id, left(coalesce(text, ''), 500) AS text, coalesce("timestamp", repaired) AS "timestamp",
    sentiment, confidence
FROM by_lexicon LEFT JOIN repairs USING (seq)
