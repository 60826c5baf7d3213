WITH $decoded,
lags AS (
    SELECT source, (epoch_us(arrived_at) - epoch_us("timestamp")) / 1e6 AS seconds,
        row_number() OVER (PARTITION BY source ORDER BY seconds) AS place,
        count(*) OVER (PARTITION BY source) AS n
    FROM decoded WHERE "timestamp" IS NOT NULL
)
SELECT source, count(*) AS records, count(*) FILTER (seconds < 0) AS ahead,
    count(*) FILTER (seconds > 3600) AS over_hour, count(*) FILTER (seconds > 86400) AS over_day,
    max(seconds) FILTER (place = ceil(50 * n / 100)) AS p50,
    max(seconds) FILTER (place = ceil(95 * n / 100)) AS p95,
    max(seconds) FILTER (place = ceil(99 * n / 100)) AS p99
FROM lags
GROUP BY source
