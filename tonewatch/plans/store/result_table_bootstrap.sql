WITH $archive
SELECT date_trunc('week', "timestamp")::DATE AS week, count(*) AS docs, count(id) AS with_id,
    min(doc_no) AS first_doc_no, max(doc_no) AS last_doc_no
FROM archive
GROUP BY week
