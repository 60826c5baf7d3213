"""Message serialization. The ``value`` of each log record holds one UTF-8 JSON object."""

from collections.abc import Sequence
from datetime import UTC, date, datetime, time, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    from_json,
    isnull,
    octet_length,
    struct,
    to_json,
    when,
)

from tonewatch.functions.json_values import parse_object
from tonewatch.operators.relational import with_computed
from tonewatch.schemas import MESSAGE_FIELDS

PLATFORM_STRING_FIELDS = ("subreddit", "url", "query")
PLATFORM_COUNTERS_SCHEMA = (
    "score bigint, num_comments bigint, metrics struct<like_count: bigint>"
)


def encode_messages(messages: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Serialize each message to a JSON ``value``, leaving ``keep`` columns outside the payload."""
    payload = struct(*[name for name in messages.columns if name not in keep])
    value = to_json(payload, {"ignoreNullFields": "false"}).cast("binary")
    return messages.select(*keep, value.alias("value"))


def decode_messages(
    records: DataFrame, fields: Sequence[str] = MESSAGE_FIELDS
) -> DataFrame:
    """Parse the given top-level JSON keys into string columns and add a ``malformed`` flag.

    A value that is not exactly one JSON object is malformed, and all its fields are null.
    Non-string fields are returned as compact JSON text.
    """
    schema = f"struct<{', '.join(f'`{name}` string' for name in fields)}>"
    parsed = with_computed(
        records, _message=parse_object(col("value").cast("string"), schema)
    )
    return parsed.select(
        *records.columns, isnull("_message").alias("malformed"), "_message.*"
    )


def decode_platform_messages(records: DataFrame) -> DataFrame:
    """Extend ``decode_messages`` with platform fields. Counters of the wrong type become null."""
    decoded = decode_messages(records, (*MESSAGE_FIELDS, *PLATFORM_STRING_FIELDS))
    # Parse counters separately, since any type error in decode_messages marks the record malformed.
    counters = from_json(col("value").cast("string"), PLATFORM_COUNTERS_SCHEMA)
    return with_computed(decoded, _counters=when(~col("malformed"), counters)).select(
        *decoded.columns,
        "_counters.score",
        "_counters.num_comments",
        "_counters.metrics.like_count",
    )


def day_bounds(
    first_day: date | None, last_day: date | None
) -> tuple[datetime | None, ...]:
    """Convert an inclusive date range to half-open UTC timestamp bounds."""
    next_day = last_day and last_day + timedelta(days=1)
    return tuple(
        day and datetime.combine(day, time(), UTC) for day in (first_day, next_day)
    )


def filter_by_arrival_date(
    records: DataFrame, first_day: date | None, last_day: date | None
) -> DataFrame:
    """Keep records that arrived within the inclusive UTC date range, using predicate pushdown."""
    start, end = day_bounds(first_day, last_day)
    if start:
        records = records.filter(col("arrived_at") >= start)
    if end:
        records = records.filter(col("arrived_at") < end)
    return records


def peek_messages(records: DataFrame, n: int = 5) -> DataFrame:
    """Return the first ``n`` raw log records, with their size in bytes.

    ``seq`` is scanned first, so that only the files containing those records are read in full.
    """
    max_seq = records.select("seq").orderBy("seq").limit(n).agg(F.max("seq")).scalar()
    first_records = records.filter(col("seq") <= max_seq).orderBy("seq").limit(n)
    return first_records.select(
        "seq", "arrived_at", "value", octet_length("value").alias("n_bytes")
    )
