WITH $tweets,
counters AS (
    SELECT id, unnest(map_keys(public_metrics)) AS metric, unnest(map_values(public_metrics)) AS amount
    FROM latest_tweets
)
SELECT created_at::DATE AS day, metric, count(*) AS tweets, sum(amount)::BIGINT AS total,
    max(amount) AS highest
FROM latest_tweets LEFT JOIN (SELECT * FROM counters WHERE amount IS NOT NULL) USING (id)
GROUP BY day, metric
