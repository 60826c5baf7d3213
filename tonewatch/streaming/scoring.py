"""Main streaming job: consume the message log, score each message, and append the results."""

import json
import logging
import time
from collections.abc import Callable
from dataclasses import dataclass
from datetime import timedelta

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, to_json, unix_micros
from pyspark.sql.streaming import StreamingQuery

from tonewatch import schemas
from tonewatch.jobs.export import EXPORT_STATUS_SCHEMA, IndexTarget, index_results
from tonewatch.operators.results import (
    BATCH_COUNTS,
    PREVIEW_ROWS,
    batch_counts,
    with_preview_lines,
    score_records,
    split_rejects,
)
from tonewatch.scoring.verdict import CONFIDENCE_THRESHOLD, Scorer
from tonewatch.sources.batch_table import BatchTable
from tonewatch.sources.result_table import ResultTable
from tonewatch.sources.tables import repartition_scan
from tonewatch.streaming.resends import first_deliveries
from tonewatch.streaming.runtime import start_foreach_batch
from tonewatch.workspace import cached

logger = logging.getLogger(__name__)

# Name of this stream's observed metrics in Spark's progress events.
ARRIVALS = "arrivals"


class ResultStore:
    """Manages the ``<path>/results`` and ``<path>/rejects`` tables, creating them if missing.

    With a ``table_name``, the results can be queried in SQL by that name. With an ``index``, they
    are also indexed, and ``<path>/refusals`` records each document the index rejects and why.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        table_name: str | None = None,
        index: IndexTarget | None = None,
    ):
        self.results = ResultTable(
            spark, f"{path}/results", schemas.LOGGED_RESULT, table_name
        )
        self.rejects = BatchTable(spark, f"{path}/rejects", schemas.REJECT)
        self.deliveries = f"{path}/deliveries"
        self.index = index
        if index:
            index.ensure()
            self.refusals = BatchTable(spark, f"{path}/refusals", EXPORT_STATUS_SCHEMA)

    def add(self, results: DataFrame, load: str) -> None:
        """Append a load of results and index it if configured. A retry completes a partial load."""
        self.results.append(results, load)
        if self.index:
            statuses = index_results(self.results.read_load(load), self.index)
            self.refusals.append(statuses.filter("status = 'refused'"), load)

    def documents(self) -> DataFrame:
        """Return the results for reports and search, keyed by ``doc_no`` (insertion order)."""
        return self.results.read().select(
            col("seq").alias("doc_no"), *schemas.RESULT_FIELDS
        )


@dataclass(frozen=True)
class BatchReport:
    """Summary of a stored batch: its ``batch_counts``, result preview, end position and duration.

    ``cursor`` is the maximum cursor in the batch, if the source log provides cursors.
    """

    load: str
    counts: dict[str, int]
    preview: list[tuple[str, str]]
    last_seq: int
    cursor: tuple | None
    duration_ms: int


def log_report(report: BatchReport) -> None:
    counts = ", ".join(f"{name} {count}" for name, count in report.counts.items())
    logger.info("Batch %s: %s", report.load, counts)
    for headline, excerpt in report.preview:
        logger.info("  %s | %s", headline, excerpt)


def store_batch(
    records: DataFrame,
    scorer: Scorer,
    store: ResultStore,
    load: str,
    threshold: float = CONFIDENCE_THRESHOLD,
) -> BatchReport | None:
    """Score the records once and write each to results or rejects. Return None for an empty batch.

    Retrying a load creates no duplicates, even if the first attempt wrote only one of the tables.
    """
    start_time = time.monotonic()
    observation = Observation()
    cursor = (
        col("cursor")
        if "cursor" in records.columns
        else lit(None).cast("array<bigint>")
    )
    end_position_aggs = F.max("seq").alias("last_seq"), to_json(F.max(cursor)).alias(
        "cursor"
    )
    with cached(score_records(repartition_scan(records), scorer, threshold)) as scored:
        # Score the batch, collect its metrics and build the preview in a single pass.
        observed, _ = split_rejects(
            scored.observe(observation, *batch_counts(), *end_position_aggs)
        )
        preview_df = with_preview_lines(observed.orderBy("seq").limit(PREVIEW_ROWS))
        preview = [
            tuple(row) for row in preview_df.select("headline", "excerpt").collect()
        ]
        metrics = observation.get
        if not metrics["found"]:
            return None
        accepted, rejected = split_rejects(scored)
        store.add(accepted, load)
        if metrics["write_errors"]:
            store.rejects.append(rejected, load)
    return BatchReport(
        load,
        {name: metrics[name] for name in BATCH_COUNTS},
        preview,
        metrics["last_seq"],
        metrics["cursor"] and tuple(json.loads(metrics["cursor"])),
        round(1000 * (time.monotonic() - start_time)),
    )


def start_scoring(
    records: DataFrame,
    scorer: Scorer,
    store: ResultStore,
    checkpoint: str,
    available_now: bool = False,
    threshold: float = CONFIDENCE_THRESHOLD,
    on_report: Callable[[BatchReport], None] = log_report,
    interval: timedelta | None = None,
) -> StreamingQuery:
    """Start scoring a stream of log records, resuming from ``checkpoint`` if it has progress.

    The query is stateless. Late, duplicate and malformed records are all stored; only duplicates
    caused by producer retries are dropped. ``on_report`` is called for each non-empty batch, after
    it is written and before the checkpoint is committed.
    """

    def process_batch(batch: DataFrame, load: str) -> None:
        with first_deliveries(batch, store.deliveries) as deduped:
            report = store_batch(deduped, scorer, store, load, threshold)
        if report:
            on_report(report)

    oldest_arrival = F.min(unix_micros("arrived_at")).alias("oldest")
    observed = records.observe(ARRIVALS, F.count("*").alias("records"), oldest_arrival)
    return start_foreach_batch(
        observed, process_batch, checkpoint, available_now, interval=interval
    )
