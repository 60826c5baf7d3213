WITH $topics,
words AS (
    SELECT doc_no, sentiment, tokens, unnest(tokens) AS token, generate_subscripts(tokens, 1) AS place
    FROM (SELECT doc_no, sentiment, $tokens AS tokens FROM scored_archive)
),
found AS (
    SELECT query, doc_no, sentiment
    FROM topics JOIN words ON token = wanted[1]
    WHERE tokens[place : place + len(wanted) - 1] = wanted
)
SELECT query, count(DISTINCT doc_no) AS docs, count(doc_no) AS occurrences,
    count(DISTINCT doc_no) FILTER (sentiment = 'positive') AS positive,
    count(DISTINCT doc_no) FILTER (sentiment = 'negative') AS negative
FROM topics LEFT JOIN found USING (query)
GROUP BY query
