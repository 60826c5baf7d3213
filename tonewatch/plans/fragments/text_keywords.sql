-- The keywords that are in at least five distinct texts, and the texts that hold them.
text_keywords AS (
    SELECT text, keyword, count(*) OVER (PARTITION BY keyword) AS texts
    FROM (
        SELECT text, unnest(list_distinct($tokens)) AS keyword
        FROM (SELECT DISTINCT text FROM scored_archive)
    )
    WHERE keyword NOT IN (SELECT word FROM stop_words)
    QUALIFY texts >= 5
),
shared_texts AS MATERIALIZED (
    SELECT a.keyword AS a, b.keyword AS b, a.texts AS a_texts, b.texts AS b_texts, count(*) AS n
    FROM text_keywords a JOIN text_keywords b ON a.text = b.text AND a.keyword <> b.keyword
    GROUP BY ALL
)
