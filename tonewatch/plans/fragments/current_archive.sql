-- The last stored copy of each message; a document without an id stands alone.
$archive,
current_archive AS (
    SELECT * FROM archive
    QUALIFY id IS NULL OR doc_no = max(doc_no) OVER (PARTITION BY id)
)
