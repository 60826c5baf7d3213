SELECT token, count(DISTINCT doc_no) AS docs, count(*) AS occurrences,
    sum(place - 1)::BIGINT AS position_sum, min(doc_no) AS first_doc_no, max(doc_no) AS last_doc_no
FROM (
    SELECT doc_no, unnest(tokens) AS token, generate_subscripts(tokens, 1) AS place
    FROM (SELECT doc_no, $tokens AS tokens FROM scored_archive)
)
GROUP BY token
