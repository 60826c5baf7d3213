WITH $archive,
hourly AS (
    SELECT source, date_trunc('hour', "timestamp") AS hour_start,
        count(*) FILTER (sentiment = 'negative') AS negative, count(*) AS docs
    FROM archive WHERE source IS NOT NULL AND "timestamp" IS NOT NULL
    GROUP BY ALL
)
SELECT *, coalesce(sum(negative) OVER day_before, 0) / 24 AS baseline
FROM hourly
WINDOW day_before AS (
    PARTITION BY source ORDER BY hour_start
    RANGE BETWEEN INTERVAL 24 HOUR PRECEDING AND INTERVAL 1 HOUR PRECEDING
)
QUALIFY negative >= 3 AND 24 * negative > 3 * coalesce(sum(negative) OVER day_before, 0)
