WITH $decoded
SELECT arrived_at::DATE AS arrival_day, count(*) AS records,
    count(*) FILTER (malformed) AS malformed,
    count(*) FILTER (NOT malformed AND id IS NULL) AS no_id,
    count(*) FILTER (NOT malformed AND $blank) AS blank_text,
    count(*) FILTER (NOT malformed AND raw_timestamp IS NULL) AS no_timestamp,
    count(*) FILTER (rejected) AS invalid_timestamp,
    count(*) FILTER (length(text) > 512) AS long_text,
    count(*) FILTER (
        NOT malformed AND coalesce(source, '') NOT IN ('reddit', 'twitter', 'reviews', 'feedback')
    ) AS unknown_source,
    count(*) FILTER (id IS NOT NULL AND seq > first_seq) AS repeated_id
FROM (SELECT *, min(seq) OVER (PARTITION BY id) AS first_seq FROM decoded)
GROUP BY arrival_day
