WITH $archive_keywords,
counted AS (
    SELECT doc_no, sentiment, keyword, count(*) OVER (PARTITION BY keyword) AS n FROM archive_keywords
)
SELECT a.keyword AS keyword_a, b.keyword AS keyword_b, count(*) AS docs,
    count(*) * (SELECT count(*) FROM archive) / (a.n * b.n) AS lift,
    avg(CASE a.sentiment WHEN 'positive' THEN 1 WHEN 'negative' THEN -1 ELSE 0 END) AS net
FROM counted a JOIN counted b ON a.doc_no = b.doc_no AND a.keyword < b.keyword
GROUP BY a.keyword, b.keyword, a.n, b.n
ORDER BY docs DESC, keyword_a, keyword_b
LIMIT 1000
