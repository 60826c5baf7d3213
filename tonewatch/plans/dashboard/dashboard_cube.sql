WITH $archive
SELECT concat_ws(',', if(grouping(week) = 0, 'week', NULL), if(grouping(source) = 0, 'source', NULL),
        if(grouping(sentiment) = 0, 'sentiment', NULL)) AS grouped_by,
    week, source, sentiment, count(*) AS docs, count(DISTINCT user_id) AS authors,
    avg(confidence) AS mean_confidence
FROM (SELECT *, date_trunc('week', "timestamp")::DATE AS week FROM archive)
GROUP BY CUBE (week, source, sentiment)
HAVING docs > 0
