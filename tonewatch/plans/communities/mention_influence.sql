WITH RECURSIVE pieces AS (
    -- Split at every '/', a mention is the start of a piece whose predecessor ends in a lone 'u'.
    SELECT lower(user_id) AS src, sentiment, string_split(lower(text), '/') AS parts
    FROM scored_archive WHERE source = 'reddit' AND user_id <> 'deleted'
),
edges AS MATERIALIZED (
    SELECT src, regexp_extract(parts[place], '^[a-z0-9_-]+') AS dst,
        bool_or(sentiment = 'negative') AS critical
    FROM (SELECT *, unnest(range(2, len(parts) + 1)) AS place FROM pieces)
    WHERE regexp_matches(parts[place - 1], '(^|[^a-z0-9_-])u\z') AND dst NOT IN ('', src)
    GROUP BY src, dst
),
nodes AS MATERIALIZED (
    SELECT handle, (SELECT count(*) FROM edges WHERE src = handle) AS degree, count(*) OVER () AS n
    FROM (SELECT src AS handle FROM edges UNION SELECT dst FROM edges)
),
ranks (step, handle, degree, n, influence) AS (
    SELECT 0, handle, degree, n, 1 / n FROM nodes
    UNION ALL
    SELECT step + 1, handle, degree, n, 0.15 / n + 0.85 * (
        coalesce(received, 0) + coalesce(sum(influence) FILTER (degree = 0) OVER (), 0) / n
    )
    FROM ranks LEFT JOIN (
        SELECT dst AS handle, sum(influence / degree) AS received
        FROM ranks JOIN edges ON src = handle GROUP BY dst
    ) USING (handle)
    WHERE step < 20
)
SELECT handle, influence, count(src) AS mentioned_by, count(*) FILTER (critical) AS critics
FROM ranks LEFT JOIN edges ON dst = handle
WHERE step = 20
GROUP BY handle, influence
