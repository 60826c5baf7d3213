WITH RECURSIVE $text_keywords,
links AS MATERIALIZED (SELECT a, b, a_texts FROM shared_texts WHERE 5 * n >= a_texts + b_texts - n),
reached (keyword, other) AS (
    SELECT a, a FROM links
    UNION
    SELECT keyword, b FROM reached JOIN links ON a = other
)
SELECT keyword, min(other) AS theme, count(*) AS theme_size, any_value(a_texts) AS texts
FROM reached JOIN (SELECT DISTINCT a AS keyword, a_texts FROM links) USING (keyword)
GROUP BY keyword
