WITH $archive,
unscored AS (
    SELECT text, date_trunc('week', "timestamp")::DATE AS week, sentiment AS "stored",
        confidence AS old_confidence
    FROM archive
),
$lexicon_scored
SELECT week, "stored", sentiment AS rescored, count(*) AS docs,
    docs / sum(docs) OVER (PARTITION BY week, "stored") AS share,
    avg(old_confidence) AS stored_confidence, avg(confidence) AS rescored_confidence
FROM by_lexicon
GROUP BY week, "stored", sentiment
