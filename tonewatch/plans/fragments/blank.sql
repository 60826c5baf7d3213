regexp_full_match(coalesce(text, ''), '[$white_space]*')
