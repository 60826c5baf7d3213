WITH $archive,
daily AS (
    SELECT source, "timestamp"::DATE AS day, count(*) AS n,
        count(*) FILTER (sentiment = 'positive') - count(*) FILTER (sentiment = 'negative') AS tone
    FROM archive WHERE source IS NOT NULL AND "timestamp" IS NOT NULL AND sentiment <> 'error'
    GROUP BY ALL
),
calendar AS (
    SELECT source, unnest(generate_series(min(day), max(day), INTERVAL 1 DAY))::DATE AS day
    FROM daily GROUP BY source
)
SELECT source, day, coalesce(n, 0) AS docs, tone / n AS net,
    coalesce(sum(n) OVER week, 0)::BIGINT AS docs_7d, sum(tone) OVER week / sum(n) OVER week AS net_7d,
    net - lag(net) OVER (PARTITION BY source ORDER BY day) AS change
FROM calendar LEFT JOIN daily USING (source, day)
WINDOW week AS (PARTITION BY source ORDER BY day ROWS 6 PRECEDING)
