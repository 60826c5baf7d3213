regexp_extract_all(lower(coalesce(text, '')), $token_pattern)
