"""Per-author streaming jobs: sessionization and alerts on streaks of negative messages."""

from collections import defaultdict
from collections.abc import Iterable, Iterator
from datetime import timedelta
from functools import partial

import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    col,
    count,
    expr,
    get,
    isnotnull,
    lit,
    make_valid_utf8,
    pmod,
    session_window,
    unix_micros,
    xxhash64,
)
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from tonewatch.functions.fields import is_named_author, label_counts
from tonewatch.functions.times import to_micros, period_number
from tonewatch.operators.relational import get_shuffle_partitions
from tonewatch.operators.results import parse_accepted_messages
from tonewatch.scoring.verdict import Scorer, score_sentiment
from tonewatch.sources import files
from tonewatch.sources.batch_table import BatchTable
from tonewatch.sources.keyed_table import KeyedTable
from tonewatch.streaming.expiry import Expiry, filter_unexpired_rows
from tonewatch.streaming.recent import with_recent_records, with_log_order
from tonewatch.streaming.runtime import (
    NO_PREALLOCATION_CONF,
    ROCKSDB_CONF,
    start_stateful_query,
)

SESSION_SCHEMA = (
    "user_id string, session_start timestamp, session_end timestamp, "
    "docs bigint, positive bigint, negative bigint"
)
SESSION_GAP = timedelta(minutes=30)
STREAK_ALERT_SCHEMA = (
    "alert_seq bigint, user_id string, first_seq bigint, alert_at timestamp"
)

# Keeps each grouped state row below 1% of its task's state.
GROUPS_PER_PARTITION = 128

# A full or partial session: start and end in microseconds, then doc, positive and negative counts.
Span = tuple[int, int, int, int, int]

_SPAN_AGGREGATIONS = [
    ("at", "min"),
    ("at", "max"),
    ("at", "count"),
    ("good", "sum"),
    ("bad", "sum"),
]
_SPAN_COLUMNS = [f"{column}_{function}" for column, function in _SPAN_AGGREGATIONS]

# Merge sessions within each partition before the shuffle to avoid skew from very active authors.
_LOCAL_SESSION_MERGE_CONF = {
    "spark.sql.streaming.sessionWindow.merge.sessions.in.local.partition": "true"
}


class AuthorSessions:
    """Sessionize each author's results, ending a session after more than ``gap`` of inactivity.

    Sessions are never finalized: a late result may extend one or merge two, which a watermarked
    session window would not allow. The state therefore holds all of an author's sessions, as five
    integers each. Tasks pre-aggregate to one span per author and ``gap``-long period to avoid skew.

    Each state row that a batch touches costs a Python call, which takes far longer than merging
    an author's spans. With ``grouped_state``, authors share state rows, whose count scales with the
    shuffle partitions. This suits large batches, such as during catch-up; a small batch still
    rewrites every author in the rows it touches. Do not change it for an existing checkpoint.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        gap: timedelta = SESSION_GAP,
        grouped_state: bool = False,
    ):
        self.table = KeyedTable(
            spark, path, SESSION_SCHEMA, ["user_id", "session_start"]
        )
        self.gap = gap
        self.grouped_state = grouped_state

    def start(
        self, results: DataFrame, checkpoint: str, available_now: bool = False
    ) -> StreamingQuery:
        valid_results = results.where(
            isnotnull("timestamp") & is_named_author(col("user_id"))
        )
        events = valid_results.select(
            make_valid_utf8("user_id").alias("user_id"),
            period_number("timestamp", self.gap).alias("period"),
            unix_micros("timestamp").alias("at"),
            expr("bigint(sentiment <=> 'positive') AS good"),
            expr("bigint(sentiment <=> 'negative') AS bad"),
        )
        span_schema = ", ".join(
            ["user_id string", *[f"{name} bigint" for name in _SPAN_COLUMNS]]
        )
        spans = events.mapInArrow(_aggregate_spans, span_schema).select(
            "user_id", array(*_SPAN_COLUMNS).alias("span")
        )
        if self.grouped_state:
            group_key = pmod(
                xxhash64("user_id"), lit(_state_groups(results, checkpoint))
            )
            grouped_spans = spans.withColumn("group", group_key).groupBy("group")
            update_fn = _update_group_sessions
            state_schema = "authors map<string, array<array<bigint>>>"
        else:
            grouped_spans = spans.groupBy("user_id")
            update_fn = _update_author_sessions
            state_schema = "sessions array<array<bigint>>"
        changes = grouped_spans.applyInPandasWithState(
            partial(update_fn, gap=to_micros(self.gap)),
            "user_id string, span array<bigint>",
            state_schema,
            "update",
            GroupStateTimeout.NoTimeout,
        ).selectExpr(
            "user_id",
            "timestamp_micros(span[0]) AS session_start",
            "timestamp_micros(span[1]) AS session_end",
            "span[2] AS docs",
            "span[3] AS positive",
            "span[4] AS negative",
        )
        write_batch = partial(self.table.upsert, deleted=col("docs") == 0)
        conf = ROCKSDB_CONF | NO_PREALLOCATION_CONF
        return start_stateful_query(
            changes, write_batch, checkpoint, available_now, "update", conf
        )

    def read(self) -> DataFrame:
        return self.table.read()


class ClosedSessions:
    """Sessionize like ``AuthorSessions``, but append each session once final and evict its state.

    A result is included if its ``arrived_at`` is within the ``expiry`` of its ``timestamp``. A
    session is final when no such result can extend it: once the latest event time passes its end by
    twice the expiry, plus the allowed lateness and the ``gap``. The state holds only open sessions,
    no Python UDFs run, and the table never contains stale rows.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        expiry: Expiry,
        gap: timedelta = SESSION_GAP,
    ):
        self.table = BatchTable(spark, path, SESSION_SCHEMA)
        self.expiry = expiry
        self.gap = gap

    def start(
        self, results: DataFrame, checkpoint: str, available_now: bool = False
    ) -> StreamingQuery:
        authored_results = results.where(is_named_author(col("user_id")))
        sessions = (
            filter_unexpired_rows(
                authored_results, "timestamp", self.expiry, clock="arrived_at"
            )
            .groupBy(
                "user_id",
                session_window("timestamp", f"{to_micros(self.gap)} microseconds"),
            )
            .agg(
                F.min("timestamp").alias("session_start"),
                F.max("timestamp").alias("session_end"),
                count("*").alias("docs"),
                *label_counts("positive", "negative"),
            )
            .drop("session_window")
        )
        write_batch = self.table.append
        conf = ROCKSDB_CONF | _LOCAL_SESSION_MERGE_CONF
        return start_stateful_query(
            sessions, write_batch, checkpoint, available_now, "append", conf
        )

    def read(self) -> DataFrame:
        return self.table.read()


class NegativeStreaks:
    """Emit one alert per streak of ``length`` or more negative messages by the same author.

    A record with the same id as its author's previous record is skipped. The state holds each
    author's last ``length`` messages. Batches must arrive in log order.

    With an ``expiry``, any longer inactivity ends an author's streak and evicts their state.
    ``grouped_state`` suits large batches, such as during catch-up; see ``with_recent_records``.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        scorer: Scorer,
        length: int = 3,
        expiry: Expiry | None = None,
        grouped_state: bool = False,
    ):
        self.alerts = BatchTable(spark, f"{path}/alerts", STREAK_ALERT_SCHEMA)
        self.scorer = scorer
        self.length = length
        self.expiry = expiry
        self.grouped_state = grouped_state

    def start(
        self, records: DataFrame, checkpoint: str, available_now: bool = False
    ) -> StreamingQuery:
        messages = parse_accepted_messages(
            with_log_order(records), ("id", "text", "timestamp", "user_id")
        )
        valid_messages = messages.where(
            isnotnull("id") & is_named_author(col("user_id"))
        )
        scored = score_sentiment(valid_messages, self.scorer).withColumn(
            "negative", col("sentiment") == "negative"
        )
        columns = ["user_id", "seq", "arrived_at", "negative"]
        windows = with_recent_records(
            scored,
            "user_id",
            columns,
            self.length,
            "id",
            self.expiry,
            self.grouped_state,
        )
        last, first, preceding = (
            get("recent", lag) for lag in (0, self.length - 1, self.length)
        )
        is_streak = (
            array_min(F.slice("recent.negative", 1, self.length)) & first["negative"]
        )
        alerts = windows.where(
            is_streak & ~preceding["negative"].eqNullSafe(True)
        ).select(
            last["seq"].alias("alert_seq"),
            last["user_id"].alias("user_id"),
            first["seq"].alias("first_seq"),
            last["arrived_at"].alias("alert_at"),
        )
        return start_stateful_query(
            alerts, self.alerts.append, checkpoint, available_now, "append"
        )

    def read(self) -> DataFrame:
        return self.alerts.read()


def _aggregate_spans(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Aggregate to one span per author and gap-long period, which cannot hold a session break."""
    for batch in batches:
        periods = pa.table(batch).group_by(["user_id", "period"], use_threads=False)
        yield from periods.aggregate(_SPAN_AGGREGATIONS).select(
            ["user_id", *_SPAN_COLUMNS]
        ).to_batches()


def _state_groups(results: DataFrame, checkpoint: str) -> int:
    """Return the number of state groups. Like the partition count, it is fixed on first start."""
    spark = results.sparkSession
    metadata_path = f"{checkpoint}/_state_groups"
    if not files.exists(spark, metadata_path):
        files.write_text(
            spark,
            metadata_path,
            str(GROUPS_PER_PARTITION * get_shuffle_partitions(results)),
        )
    return int(files.read_text(spark, metadata_path))


def _update_author_sessions(
    author: tuple[str], frames: Iterator[pd.DataFrame], state: GroupState, gap: int
) -> Iterator[pd.DataFrame]:
    new_spans = [tuple(span.tolist()) for frame in frames for span in frame["span"]]
    sessions, changes = _merge_sessions(
        state.get[0] if state.exists else [], new_spans, gap
    )
    state.update((sessions,))
    yield pd.DataFrame({"user_id": author[0], "span": changes})


def _update_group_sessions(
    _: tuple[int], frames: Iterator[pd.DataFrame], state: GroupState, gap: int
) -> Iterator[pd.DataFrame]:
    sessions = state.get[0] if state.exists else {}
    spans_by_author, rows = defaultdict(list), []
    for frame in frames:
        for author, span in zip(frame["user_id"].tolist(), frame["span"].tolist()):
            spans_by_author[author].append(tuple(span.tolist()))
    for author, spans in spans_by_author.items():
        sessions[author], changes = _merge_sessions(
            sessions.get(author, []), spans, gap
        )
        rows += [(author, change) for change in changes]
    state.update((sessions,))
    yield pd.DataFrame(rows, columns=["user_id", "span"])


def _merge_sessions(
    stored_sessions: list[list[int]], new_spans: list[Span], gap: int
) -> tuple[list[Span], list[Span]]:
    """Return an author's merged sessions and the changes. Removed starts get zero-doc tombstones."""
    previous = set(map(tuple, stored_sessions))
    sessions = _merged([*previous, *new_spans], gap)
    removed_starts = {session[0] for session in previous} - {
        session[0] for session in sessions
    }
    return sessions, [
        *(set(sessions) - previous),
        *[(start, start, 0, 0, 0) for start in removed_starts],
    ]


def _merged(spans: Iterable[Span], gap: int) -> list[Span]:
    sessions = []
    for span in sorted(spans):
        if sessions and span[0] - sessions[-1][1] <= gap:
            start, end, *counts = sessions.pop()
            span = (start, max(end, span[1]), *map(sum, zip(counts, span[2:])))
        sessions.append(span)
    return sessions
