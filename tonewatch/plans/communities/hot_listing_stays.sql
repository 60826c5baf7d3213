WITH $posts,
sightings AS (
    SELECT *, coalesce(fetched_at > lag(fetched_at) OVER polls + INTERVAL 20 MINUTE, true) AS opens
    FROM posts WHERE place <= 10
    WINDOW polls AS (PARTITION BY id ORDER BY fetched_at)
)
SELECT id, min(fetched_at) AS first_seen, max(fetched_at) AS last_seen, count(*) AS polls,
    min(listing_rank) AS best_rank,
    last(score ORDER BY fetched_at) - first(score ORDER BY fetched_at) AS score_gain
FROM (SELECT *, sum(opens::INTEGER) OVER (PARTITION BY id ORDER BY fetched_at) AS stay FROM sightings)
GROUP BY id, stay
