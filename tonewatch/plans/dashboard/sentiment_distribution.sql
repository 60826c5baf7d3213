SELECT sentiment, count(*) AS docs, docs / sum(docs) OVER () AS share
FROM scored_archive
GROUP BY sentiment
