WITH RECURSIVE $text_keywords,
nodes AS MATERIALIZED (
    SELECT keyword, texts, sign(weight)::DOUBLE AS seed
    FROM (SELECT DISTINCT keyword, texts FROM text_keywords) LEFT JOIN tone_lexicon ON term = keyword
),
spread (step, keyword, polarity) AS (
    SELECT 0, keyword, coalesce(seed, 0) FROM nodes
    UNION ALL
    SELECT step + 1, a, coalesce(any_value(seed), sum(n * polarity) / sum(n))
    FROM spread JOIN shared_texts ON b = spread.keyword JOIN nodes ON nodes.keyword = a
    WHERE step < 10
    GROUP BY step, a
)
SELECT keyword, texts, coalesce(polarity, 0) AS polarity
FROM nodes LEFT JOIN (SELECT * FROM spread WHERE step = 10) USING (keyword)
WHERE seed IS NULL
