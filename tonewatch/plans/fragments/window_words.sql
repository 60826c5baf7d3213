-- The tokens in the first 512 characters of each distinct text of "unscored".
window_words AS (
    SELECT text, unnest(tokens) AS token, generate_subscripts(tokens, 1) AS place
    FROM (
        SELECT text, regexp_extract_all(lower(left(text, 512)), $token_pattern) AS tokens
        FROM (SELECT DISTINCT text FROM unscored)
    )
)
