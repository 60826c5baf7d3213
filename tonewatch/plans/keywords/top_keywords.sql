WITH $archive_keywords
SELECT keyword, count(*) AS docs FROM archive_keywords
GROUP BY keyword
ORDER BY docs DESC, keyword
LIMIT 50
