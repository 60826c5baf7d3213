WITH unscored AS (SELECT text, rating FROM rated_messages WHERE rating IS NOT NULL),
$lexicon_scored,
$model_verdicts,
verdicts AS (
    SELECT 'lexicon' AS scorer, rating, sentiment FROM by_lexicon
    UNION ALL SELECT 'classifier', rating, sentiment FROM by_model
),
cells AS (
    SELECT scorer, unnest(['positive', 'negative', 'neutral']) AS label
    FROM (SELECT unnest(['lexicon', 'classifier']) AS scorer)
)
SELECT scorer, label, count(*) FILTER (rating = label) AS rated,
    count(*) FILTER (sentiment = label) AS predicted,
    count(*) FILTER (rating = label AND sentiment = label) AS correct,
    correct / nullif(predicted, 0) AS "precision", correct / nullif(rated, 0) AS recall,
    2 * correct / nullif(rated + predicted, 0) AS f1
FROM cells LEFT JOIN verdicts USING (scorer)
GROUP BY scorer, label
