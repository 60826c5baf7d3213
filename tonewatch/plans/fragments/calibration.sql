-- "calibration": the isotonic fit on folds 1 to 4; "by_model": all rated rows, scored.
unscored AS (SELECT text, rating, fold FROM rated_messages WHERE rating IS NOT NULL),
$model_scored,
bins AS MATERIALIZED (
    SELECT least(floor(model_score * 100), 99)::INTEGER AS bin, count(*) AS examples,
        count(*) FILTER (lower(label) = rating) AS correct
    FROM by_model WHERE model_score IS NOT NULL AND fold > 0
    GROUP BY bin
),
stretches AS (
    SELECT low.bin AS low, high.bin AS high, sum(inside.correct) / sum(inside.examples) AS agreement
    FROM bins low JOIN bins inside ON inside.bin >= low.bin JOIN bins high ON high.bin >= inside.bin
    GROUP BY low.bin, high.bin
),
-- An isotonic fit is the highest, over starts, of the lowest mean of a stretch that covers the bin.
calibration AS (
    SELECT bin, examples, correct, max(lowest) AS calibrated
    FROM (
        SELECT bin, examples, correct, low, min(agreement) AS lowest
        FROM bins JOIN stretches ON bin BETWEEN low AND high
        GROUP BY ALL
    )
    GROUP BY ALL
)
