-- One row per stored document and keyword in its text.
$archive,
archive_keywords AS (
    SELECT * FROM (SELECT *, unnest(list_distinct($tokens)) AS keyword FROM archive)
    WHERE keyword NOT IN (SELECT word FROM stop_words)
)
