WITH documents AS (
    SELECT doc_no, $tokens AS tokens, len(tokens) AS size FROM scored_archive WHERE size > 0
),
postings AS (
    SELECT token, doc_no, size, count(*) AS tf, count(*) OVER (PARTITION BY token) AS n
    FROM (SELECT doc_no, size, unnest(tokens) AS token FROM documents)
    GROUP BY token, doc_no, size
),
terms AS (
    SELECT search_name, unnest(list_distinct(regexp_extract_all(lower(query), $token_pattern))) AS token
    FROM saved_searches
),
scores AS (
    SELECT search_name, doc_no, sum(
        ln(1 + ((SELECT count(*) FROM documents) - n + 0.5) / (n + 0.5)) * tf * 2.2
        / (tf + 1.2 * (0.25 + 0.75 * size / (SELECT avg(size) FROM documents)))
    ) AS score
    FROM terms JOIN postings USING (token)
    GROUP BY search_name, doc_no
)
SELECT search_name,
    row_number() OVER (PARTITION BY search_name ORDER BY round(score, 6) DESC, doc_no)::INTEGER AS rank,
    doc_no, score
FROM scores
QUALIFY rank <= 10
