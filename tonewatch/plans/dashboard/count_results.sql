SELECT count(*) AS docs FROM scored_archive
