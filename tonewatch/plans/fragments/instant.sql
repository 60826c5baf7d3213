CASE WHEN regexp_full_match(raw_timestamp, $time_pattern) THEN make_timestamp(epoch_us(try_cast(
    raw_timestamp || if(regexp_matches(raw_timestamp, '(Z|[+-]\d\d:\d\d)\z'), '', 'Z') AS TIMESTAMPTZ
))) END
