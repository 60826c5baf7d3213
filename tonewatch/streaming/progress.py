"""Record streaming progress metrics as tables that can be read while the queries run.

Each batch writes one small JSON file atomically, without running a Spark job.
"""

import json
import threading
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    aggregate,
    coalesce,
    col,
    expr,
    flatten,
    from_json,
    get,
    lit,
    map_values,
    transform,
)
from pyspark.sql.streaming import StreamingQueryListener

from tonewatch.operators.results import BATCH_COUNTS
from tonewatch.sources import files
from tonewatch.sources.message_log import MessageLog
from tonewatch.streaming.runtime import make_load_id
from tonewatch.streaming.scoring import ARRIVALS, BatchReport, ResultStore, log_report

BATCH_METRICS_SCHEMA = (
    f"query_id string, batch_no int, {', '.join(f'{name} bigint' for name in BATCH_COUNTS)}, "
    "last_seq bigint, stored_total bigint, backlog bigint, duration_ms bigint"
)

# The subset of fields read from Spark's progress events.
_PROGRESS_EVENT_SCHEMA = (
    "id string, batchId bigint, timestamp timestamp, numInputRows bigint, "
    "durationMs struct<triggerExecution: bigint>, "
    "stateOperators array<struct<numRowsTotal: bigint, numRowsUpdated: bigint>>, "
    "sources array<struct<endOffset: string, latestOffset: string>>, "
    f"observedMetrics struct<{ARRIVALS}: struct<oldest: bigint>>"
)

_FINAL_EVENTS_TIMEOUT_SECONDS = 30


class ScoringProgress:
    """Writes the scoring stream's metrics under ``path``. Pass ``record`` as its ``on_report``.

    Each batch's row is written before the checkpoint is committed, so a crash cannot lose it, and
    a replayed batch overwrites the same row.
    """

    def __init__(self, path: str, log: MessageLog, store: ResultStore):
        self.path = path
        self.log = log
        self.results = store.results
        self._counted: tuple[str, int] | None = None

    def record(self, report: BatchReport) -> None:
        log_report(report)
        query_id, _, batch_id = report.load.rpartition("-")
        row = {
            "query_id": query_id,
            "batch_no": int(batch_id) + 1,
            **report.counts,
            "last_seq": report.last_seq,
            "stored_total": self._stored_total(report),
            "backlog": self.log.backlog(report.cursor),
            "duration_ms": report.duration_ms,
        }
        file_path = f"{self.path}/batches/{report.load}.json"
        files.write_text(self.results.spark, file_path, json.dumps(row), replace=True)

    def _stored_total(self, report: BatchReport) -> int:
        """Return the running total of stored results.

        The first batch may be a replay, so it counts the table. Later batches increment the total.
        """
        if self._counted and self._counted[0] != report.load:
            self._counted = report.load, self._counted[1] + report.counts["indexed"]
        else:
            self._counted = report.load, self.results.read().count()
        return self._counted[1]


@contextmanager
def recording_events(spark: SparkSession, path: str) -> Iterator[None]:
    """Record progress events under ``path`` for queries that start and end within the context."""
    recorder = _EventRecorder(spark, f"{path}/events")
    spark.streams.addListener(recorder)
    try:
        yield
    finally:
        recorder.wait_for_last_events()
        spark.streams.removeListener(recorder)


def read_progress(spark: SparkSession, path: str) -> DataFrame:
    """Return one ``BATCH_METRICS_SCHEMA`` row per non-empty batch of the scoring stream.

    Only the Spark source knows a topic's ``backlog``, so it is taken from the recorded events.
    """
    events = read_events(spark, path).select("query_id", "batch_no", "offsets_behind")
    return (
        _read_json(spark, f"{path}/batches", BATCH_METRICS_SCHEMA)
        .join(events, ["query_id", "batch_no"], "left")
        .withColumn("backlog", coalesce("backlog", "offsets_behind"))
        .drop("offsets_behind")
    )


def read_events(spark: SparkSession, path: str) -> DataFrame:
    """Return the timing, state size and offset lag of each recorded batch, across all queries.

    ``waited_ms`` is how long the oldest record of a scoring batch had been in the log. Spark emits
    each event after committing the checkpoint, so the last one before a crash may be missing.
    """
    source = get("sources", 0)
    wait_ms_expr = (
        f"(unix_micros(timestamp) - observedMetrics.{ARRIVALS}.oldest) div 1000"
    )
    return _read_json(spark, f"{path}/events", _PROGRESS_EVENT_SCHEMA).select(
        col("id").alias("query_id"),
        (col("batchId") + 1).cast("int").alias("batch_no"),
        col("timestamp").alias("started_at"),
        col("durationMs.triggerExecution").alias("trigger_ms"),
        col("numInputRows").alias("rows_read"),
        expr(wait_ms_expr).alias("waited_ms"),
        (
            _sum_offsets(source["latestOffset"]) - _sum_offsets(source["endOffset"])
        ).alias("offsets_behind"),
        _sum(col("stateOperators.numRowsTotal")).alias("state_rows"),
        _sum(col("stateOperators.numRowsUpdated")).alias("state_rows_updated"),
    )


class _EventRecorder(StreamingQueryListener):
    def __init__(self, spark: SparkSession, directory: str):
        self._session = spark
        self._folder = directory
        self._running = set()
        self._changed = threading.Condition()

    def onQueryStarted(self, event) -> None:
        self._running.add(event.runId)

    def onQueryProgress(self, event) -> None:
        progress = event.progress
        # Skip triggers with no new data, which Spark reports under the next batch's ID.
        if progress.runId in self._running and "addBatch" in progress.durationMs:
            file_path = (
                f"{self._folder}/{make_load_id(progress.id, progress.batchId)}.json"
            )
            files.write_text(self._session, file_path, progress.json, replace=True)

    def onQueryTerminated(self, event) -> None:
        with self._changed:
            self._running.discard(event.runId)
            self._changed.notify_all()

    def wait_for_last_events(self) -> None:
        with self._changed:
            self._changed.wait_for(
                lambda: not self._running, _FINAL_EVENTS_TIMEOUT_SECONDS
            )


def _read_json(spark: SparkSession, directory: str, schema: str) -> DataFrame:
    if not files.exists(spark, directory):
        return spark.createDataFrame([], schema).limit(0)
    return spark.read.schema(schema).json(directory)


def _sum_offsets(offsets: Column) -> Column:
    """Sum a topic's JSON-encoded partition offsets. Return null for other source types."""
    topics = map_values(from_json(offsets, "map<string, map<string, bigint>>"))
    return _sum(flatten(transform(topics, lambda partitions: map_values(partitions))))


def _sum(numbers: Column) -> Column:
    return aggregate(numbers, lit(0).cast("bigint"), lambda acc, x: acc + x)
