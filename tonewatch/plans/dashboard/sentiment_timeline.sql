WITH $archive
SELECT *, docs / sum(docs) OVER (PARTITION BY hour_start) AS share
FROM (
    SELECT date_trunc('hour', "timestamp") AS hour_start, sentiment, count(*) AS docs
    FROM archive WHERE "timestamp" IS NOT NULL
    GROUP BY ALL
)
