WITH $decoded,
$platform_fields,
unscored AS (
    SELECT source, text, coalesce(score, like_count) AS engagement
    FROM platform_fields WHERE id IS NOT NULL
    QUALIFY seq = max(seq) OVER (PARTITION BY id)
),
$lexicon_scored
SELECT source, sentiment, count(*) AS messages, count(engagement) AS measured,
    avg(engagement) AS mean_engagement, median(engagement::DOUBLE) AS median_engagement,
    max(engagement) AS max_engagement
FROM by_lexicon
GROUP BY source, sentiment
