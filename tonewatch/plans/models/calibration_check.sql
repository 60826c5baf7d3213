WITH $calibration,
held_out AS (
    SELECT *, least(floor(model_score * 100), 99)::INTEGER AS own_bin
    FROM by_model WHERE model_score IS NOT NULL AND fold = 0
)
SELECT own_bin // 5 * 5 AS from_pct, count(*) AS examples,
    avg((lower(label) = rating)::INTEGER) AS agreement, avg(model_score) AS mean_score,
    avg(calibrated) AS mean_calibrated
FROM held_out ASOF LEFT JOIN calibration ON own_bin >= bin
GROUP BY from_pct
