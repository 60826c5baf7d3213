-- The stored documents, with their time as a UTC clock reading.
archive AS (
    SELECT * REPLACE (make_timestamp(epoch_us("timestamp")) AS "timestamp") FROM scored_archive
)
