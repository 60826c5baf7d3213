SELECT seq, make_timestamp(epoch_us(arrived_at)) AS arrived_at, value,
    octet_length(value)::INTEGER AS n_bytes
FROM stream_records
ORDER BY seq
LIMIT 5
