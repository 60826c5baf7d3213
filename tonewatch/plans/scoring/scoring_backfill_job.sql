WITH $scored_log
SELECT arrived_at::DATE AS arrival_day, source, sentiment, count(*) AS docs,
    avg(confidence) AS mean_confidence,
    sum(length(left(coalesce(text, ''), 500)))::BIGINT AS text_chars
FROM by_lexicon WHERE NOT rejected
GROUP BY ALL
