WITH $decoded
SELECT seq, id, length(text)::INTEGER AS n_chars,
    'ValueError: ' || n_tokens || ' tokens, but the model takes 128' AS error
FROM (
    SELECT *, len(regexp_extract_all(lower(left(text, 512)), $token_pattern)) AS n_tokens FROM decoded
)
WHERE n_tokens > 128
