SELECT source, count(*) AS docs,
    count(*) FILTER (sentiment = 'positive') AS positive,
    count(*) FILTER (sentiment = 'negative') AS negative,
    count(*) FILTER (sentiment = 'neutral') AS neutral,
    count(*) FILTER (sentiment = 'error') AS errors,
    count(*) FILTER (starts_with(id, 'sample_')) AS sample_docs,
    docs / sum(docs) OVER () AS share, (positive - negative) / docs AS net
FROM scored_archive
GROUP BY source
