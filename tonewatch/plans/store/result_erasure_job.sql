SELECT doc_no, id, text, make_timestamp(epoch_us("timestamp")) AS "timestamp", user_id, sentiment,
    len(list_distinct($tokens))::INTEGER AS index_tokens
FROM scored_archive
WHERE (
    epoch_us("timestamp") < epoch_us(TIMESTAMP '2024-01-08')
    OR user_id = 'wirefeed_bot'
    OR id IN (SELECT id FROM scored_archive WHERE user_id = 'wirefeed_bot')
) IS NOT TRUE
