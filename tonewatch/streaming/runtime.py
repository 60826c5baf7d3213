"""Helpers for starting and stopping micro-batch streaming queries."""

import logging
import signal
import threading
from collections.abc import Callable, Iterator, Mapping
from contextlib import contextmanager
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

logger = logging.getLogger(__name__)

BatchHandler = Callable[[DataFrame, str], object]

# Keep state on executor disks and upload only each batch's changes. Both sides of a join share
# one RocksDB instance.
ROCKSDB_CONF = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.join.stateFormatVersion": "3",
}

# By default, RocksDB preallocates about 4 MB of disk per open state store, regardless of its size.
NO_PREALLOCATION_CONF = {
    "spark.sql.streaming.stateStore.rocksdb.allowFAllocate": "false"
}

_query_start_lock = threading.Lock()


def start_foreach_batch(
    stream: DataFrame,
    handler: BatchHandler,
    checkpoint: str,
    available_now: bool,
    output_mode: str = "append",
    interval: timedelta | None = None,
) -> StreamingQuery:
    """Start a query that calls ``handler(batch, load_id)`` and checkpoints for each micro-batch.

    ``load_id`` is stable when a batch is replayed after a crash, and unique across checkpoints.
    With ``available_now``, the query stops once it has caught up. Otherwise a batch is triggered
    every ``interval``, or as soon as new data arrives if no interval is set.
    """

    def on_batch(batch: DataFrame, batch_id: int) -> None:
        query_id = batch.sparkSession.sparkContext.getLocalProperty(
            "sql.streaming.queryId"
        )
        handler(batch, make_load_id(query_id, batch_id))

    writer = stream.writeStream.outputMode(output_mode).foreachBatch(on_batch)
    if available_now:
        writer = writer.trigger(availableNow=True)
    elif interval:
        writer = writer.trigger(processingTime=f"{interval.total_seconds():f} seconds")
    return writer.start(checkpointLocation=checkpoint)


def start_stateful_query(
    stream: DataFrame,
    write_batch: Callable[[DataFrame, str], bool],
    checkpoint: str,
    available_now: bool,
    output_mode: str,
    settings: Mapping[str, str] = ROCKSDB_CONF,
) -> StreamingQuery:
    """Start a stateful query via ``start_foreach_batch``. Session config overrides ``settings``.

    ``write_batch`` must return False if it skipped the batch because the load was already written.
    """

    def process_batch(batch: DataFrame, load_id: str) -> None:
        if not write_batch(batch, load_id):
            # Force evaluation, since state is committed only if the batch is computed.
            batch.write.save(format="noop", mode="append")

    sc = stream.sparkSession.sparkContext
    if sc.master.startswith("local["):
        # Each partition opens and commits its own state stores, so the default partition count
        # is too high for one machine.
        settings = {
            "spark.sql.shuffle.partitions": str(sc.defaultParallelism),
            **settings,
        }
    with _temporary_conf_defaults(stream.sparkSession, settings):
        return start_foreach_batch(
            stream, process_batch, checkpoint, available_now, output_mode
        )


def make_load_id(query_id: object, batch_id: int) -> str:
    return f"{query_id}-{batch_id}"


def run_until_stopped(query: StreamingQuery) -> None:
    """Block until the query ends. Stop it cleanly on SIGINT or SIGTERM, and raise if it fails."""
    stop_requested = threading.Event()
    previous_handlers = {
        signum: signal.signal(signum, lambda *_: stop_requested.set())
        for signum in (signal.SIGINT, signal.SIGTERM)
    }
    try:
        while not query.awaitTermination(1):
            if stop_requested.is_set():
                logger.info(
                    "Stopping; an unfinished batch will be redone at the next start"
                )
                break
    finally:
        query.stop()
        for signum, handler in previous_handlers.items():
            signal.signal(signum, handler)


@contextmanager
def _temporary_conf_defaults(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily apply any ``settings`` that are not already set on the session.

    A query copies the session config at startup, which is the only way to configure it.
    """
    with _query_start_lock:
        unset_keys = [key for key in settings if spark.conf.get(key, None) is None]
        for key in unset_keys:
            spark.conf.set(key, settings[key])
        try:
            yield
        finally:
            for key in unset_keys:
                spark.conf.unset(key)
