SELECT sentiment, keyword, count(DISTINCT doc_no) AS docs, count(*) AS occurrences,
    row_number() OVER (PARTITION BY sentiment ORDER BY docs DESC, keyword)::INTEGER AS rank
FROM (SELECT doc_no, sentiment, unnest($tokens) AS keyword FROM scored_archive)
WHERE keyword NOT IN (SELECT word FROM stop_words)
GROUP BY sentiment, keyword
QUALIFY rank <= 50
