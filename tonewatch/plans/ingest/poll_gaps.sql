WITH polls AS (
    SELECT 'r/' || subreddit AS feed, epoch_us(fetched_at) AS polled FROM forum_posts
    UNION SELECT 'tweets', epoch_us(fetched_at) FROM tweet_pages
)
SELECT feed, make_timestamp(before) AS gap_start, make_timestamp(polled) AS gap_end,
    floor((polled - before) / 900e6 + 0.5)::BIGINT - 1 AS missed
FROM (SELECT *, lag(polled) OVER (PARTITION BY feed ORDER BY polled) AS before FROM polls)
WHERE missed >= 1
