WITH filled AS (
    SELECT sentiment, least(floor(confidence * 20), 19)::INTEGER AS bin, count(*) AS n
    FROM scored_archive GROUP BY ALL
),
bins AS (SELECT sentiment, unnest(range(20))::INTEGER AS bin FROM (SELECT DISTINCT sentiment FROM filled))
SELECT sentiment, bin, coalesce(n, 0) AS docs,
    sum(docs) OVER (PARTITION BY sentiment ORDER BY bin) / sum(docs) OVER (PARTITION BY sentiment)
        AS cumulative_share
FROM bins LEFT JOIN filled USING (sentiment, bin)
