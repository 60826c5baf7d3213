WITH $archive_keywords,
daily AS (
    SELECT "timestamp"::DATE AS day, keyword, count(*) AS docs,
        avg((sentiment = 'negative')::INTEGER) AS negative_share
    FROM archive_keywords WHERE "timestamp" IS NOT NULL
    GROUP BY ALL
),
lifted AS (
    SELECT *, coalesce(sum(docs) OVER (
            PARTITION BY keyword ORDER BY day
            RANGE BETWEEN INTERVAL 7 DAY PRECEDING AND INTERVAL 1 DAY PRECEDING
        ), 0)::BIGINT AS prior_docs,
        7 * docs / (prior_docs + 7) AS lift
    FROM daily
)
SELECT day, keyword,
    row_number() OVER (PARTITION BY day ORDER BY lift DESC, docs DESC, keyword)::INTEGER AS rank,
    docs, prior_docs, lift, negative_share
FROM lifted WHERE docs >= 3
QUALIFY rank <= 10
