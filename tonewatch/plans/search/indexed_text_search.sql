SELECT doc_no, id, sentiment,
    len(list_intersect($tokens, ['battery', 'charger']))::INTEGER AS matched, matched = 2 AS has_all
FROM scored_archive
WHERE matched > 0
