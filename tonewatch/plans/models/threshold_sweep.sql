WITH unscored AS (SELECT text, rating FROM rated_messages WHERE rating IS NOT NULL),
$model_scored,
tried AS (
    SELECT threshold_pct::INTEGER AS threshold_pct, rating,
        CASE WHEN failed THEN 'error' WHEN model_score > threshold_pct / 100 THEN lower(label)
            WHEN rating IS NOT NULL THEN 'neutral' END AS verdict
    FROM range(50, 100) AS thresholds (threshold_pct) LEFT JOIN by_model ON true
)
SELECT threshold_pct, count(*) FILTER (verdict = 'positive') AS positive,
    count(*) FILTER (verdict = 'negative') AS negative,
    count(*) FILTER (verdict = 'neutral') AS neutral, count(*) FILTER (verdict = 'error') AS errors,
    count(*) FILTER (verdict = rating) AS correct, correct / nullif(count(rating), 0) AS accuracy,
    row_number() OVER (ORDER BY correct DESC, threshold_pct) = 1 AS is_best
FROM tried
GROUP BY threshold_pct
