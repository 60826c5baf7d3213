WITH texts AS (
    SELECT doc_no, id, sentiment, text FROM scored_archive
    UNION ALL BY NAME
    SELECT unnest(['映画', '電池', '駅', '新しい画面', '画映', 'Battery']) AS text
),
split AS (
    SELECT *, flatten(list_transform($tokens, lambda token: regexp_extract_all(
        token, '[\p{Han}\p{Hiragana}\p{Katakana}]|[^\p{Han}\p{Hiragana}\p{Katakana}]+'
    ))) AS units
    FROM texts
),
found AS (
    SELECT q.text AS query, d.doc_no, d.id, d.sentiment,
        list_filter(range(len(d.units)), lambda n: d.units[n + 1 : n + len(q.units)] = q.units)
            AS starts
    FROM split q JOIN split d
        ON q.doc_no IS NULL AND d.doc_no IS NOT NULL AND list_has_all(d.units, q.units)
)
SELECT query, doc_no, id, sentiment, len(starts) AS occurrences,
    starts[1]::INTEGER AS first_position
FROM found
WHERE len(starts) > 0
