WITH $decoded,
unscored AS (SELECT * FROM decoded),
$model_scored
SELECT time_bucket(INTERVAL 15 MINUTE, arrived_at) AS batch_start, count(*) AS found,
    count(*) FILTER (NOT rejected) AS indexed,
    count(*) FILTER (sentiment = 'positive') AS positive,
    count(*) FILTER (sentiment = 'neutral' AND NOT is_blank) AS neutral,
    count(*) FILTER (sentiment = 'negative') AS negative,
    count(*) FILTER (is_blank) AS blank,
    count(*) FILTER (sentiment = 'error') AS score_errors,
    count(*) FILTER (rejected) AS write_errors,
    score_errors + write_errors AS errors
FROM by_model
GROUP BY batch_start
