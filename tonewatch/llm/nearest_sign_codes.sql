WITH codes AS (
    SELECT vec_id, list_transform(embedding, lambda x: coalesce(x > 0 AND NOT isnan(x), false)) AS bits
    FROM embeddings
    WHERE embedding IS NOT NULL
), distances AS (
    SELECT q.vec_id AS query_id, c.vec_id AS neighbour_id,
        len(list_filter(list_zip(q.bits, c.bits),
            lambda pair: coalesce(pair[1], false) <> coalesce(pair[2], false)))::INT AS distance
    FROM codes q, codes c
    WHERE q.vec_id % 50 = 0
)
SELECT query_id, (row_number() OVER (PARTITION BY query_id ORDER BY distance, neighbour_id))::INT AS rank,
    neighbour_id, distance
FROM distances
QUALIFY rank <= 10
