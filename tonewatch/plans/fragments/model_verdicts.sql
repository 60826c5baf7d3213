-- "by_model": the rows of "unscored" with the supplied model's label, score and verdict.
model_weights AS (
    SELECT name, layer, bias, unnest(weights) AS weight, generate_subscripts(weights, 1) AS axis
    FROM classifier_weights
),
model_hidden AS (
    SELECT text, axis, tanh(sum(weight)) AS x
    FROM window_words JOIN model_weights ON name = token AND layer = 'token'
    GROUP BY text, axis
),
model_margins AS (
    SELECT text, sum(x * weight * if(name = 'POSITIVE', 1, -1)) AS margin
    FROM model_hidden JOIN model_weights USING (axis)
    WHERE layer = 'class'
    GROUP BY text
),
model_outputs AS (
    SELECT * EXCLUDE (margin),
        CASE WHEN NOT is_blank AND NOT failed THEN if(margin > 0, 'POSITIVE', 'NEGATIVE') END AS label,
        CASE WHEN NOT is_blank AND NOT failed THEN 1 / (1 + exp(-abs(margin))) END AS model_score
    FROM (
        SELECT unscored.*, $blank AS is_blank,
            len(regexp_extract_all(lower(left(coalesce(text, ''), 512)), $token_pattern)) > 128
                AS failed,
            coalesce(margin, 0) + (
                SELECT sum(bias * if(name = 'POSITIVE', 1, -1))
                FROM classifier_weights WHERE layer = 'class'
            ) AS margin
        FROM unscored LEFT JOIN model_margins USING (text)
    )
),
by_model AS (
    SELECT *,
        CASE WHEN failed THEN 'error' WHEN model_score > 0.6 THEN lower(label) ELSE 'neutral' END
            AS sentiment,
        coalesce(model_score, 0) AS confidence
    FROM model_outputs
)
