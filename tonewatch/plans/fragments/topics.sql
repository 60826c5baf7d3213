topics AS (
    SELECT query, is_default, regexp_extract_all(lower(query), $token_pattern) AS wanted
    FROM search_topics
)
