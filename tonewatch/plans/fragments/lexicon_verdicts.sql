-- "by_lexicon": the rows of "unscored" with the lexicon's verdict on their text.
lexicon_sums AS (
    SELECT text, sum(weight * if(before IN ('not', 'never'), -1, 1)) AS s
    FROM (SELECT *, lag(token) OVER (PARTITION BY text ORDER BY place) AS before FROM window_words)
    JOIN tone_lexicon ON term = token
    GROUP BY text
),
by_lexicon AS (
    SELECT * EXCLUDE (s),
        CASE WHEN s > 1 THEN 'positive' WHEN s < -1 THEN 'negative' ELSE 'neutral' END AS sentiment,
        if($blank, 0, (abs(coalesce(s, 0)) + 2) / (abs(coalesce(s, 0)) + 4))::DOUBLE AS confidence
    FROM unscored LEFT JOIN lexicon_sums USING (text)
)
