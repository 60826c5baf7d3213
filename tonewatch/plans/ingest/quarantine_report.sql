WITH $landed,
$checked_posts,
$checked_tweets
SELECT file_name, count(*) AS lines, count(*) FILTER (NOT good) AS quarantined,
    quarantined / lines AS share
FROM (SELECT file_name, good FROM checked_posts UNION ALL SELECT file_name, good FROM checked_tweets)
GROUP BY file_name
HAVING quarantined > 0
