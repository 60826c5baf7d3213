WITH $posts,
unscored AS (
    SELECT id, substr(text, start, 512) AS text
    FROM (SELECT id, text, unnest(range(1, length(text) + 2, 512)) AS start FROM latest_posts)
),
$model_scored,
combined AS (
    SELECT id, count(*) FILTER (NOT is_blank)::INTEGER AS pieces,
        count(*) FILTER (failed)::INTEGER AS failed,
        weighted_avg(if(label = 'POSITIVE', model_score, 1 - model_score), length(text)) AS p_positive
    FROM by_model GROUP BY id
)
SELECT *,
    CASE WHEN pieces > 0 AND pieces = failed THEN 'error' WHEN p_positive > 0.6 THEN 'positive'
        WHEN 1 - p_positive > 0.6 THEN 'negative' ELSE 'neutral' END AS sentiment,
    coalesce(greatest(p_positive, 1 - p_positive), 0) AS confidence
FROM combined
