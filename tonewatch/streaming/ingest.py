"""Scheduled incremental ingest: each run publishes the polls landed since the last, then exits."""

import logging
import uuid
from contextlib import ExitStack
from functools import partial

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    col,
    collect_list,
    every,
    explode,
    flatten,
    isnotnull,
    isnull,
    lit,
    size,
)

from tonewatch.jobs.ingest import Feed, IngestReport, publish_messages
from tonewatch.jobs.landing import QUARANTINE_SCHEMA
from tonewatch.operators.relational import join_on_keys, latest_per_key, union_all
from tonewatch.sources import damage, files, landed
from tonewatch.sources.batch_table import BatchTable, CommitFolder, is_batch_table
from tonewatch.sources.ledger import PublicationLedger
from tonewatch.sources.message_log import MessageLog
from tonewatch.streaming.runtime import start_foreach_batch
from tonewatch.workspace import cached

logger = logging.getLogger(__name__)

# A file's status in a run: the load that publishes it, or the reason it is unreadable.
FILE_STATE_SCHEMA = (
    "entry bigint, run string, source string, path string, load string, reason string"
)

# Compact the file states after this many runs to bound the number of files that each run opens.
_COMPACT_EVERY = 32


class ScheduledIngest:
    """Run incremental ingests, persisting their state under ``path``.

    The state tracks the files read and the listings published for each poll, so a listing that
    lands again in a new file is not sent twice. A listing must land in full, as its limit applies
    to the rows found in a single run. An unreadable file does not block the others. Every run
    retries it, so its contents are published exactly once after it has been repaired.
    """

    def __init__(self, spark: SparkSession, log: MessageLog, path: str):
        self.spark = spark
        self.log = log
        self.path = path
        self.ledger = PublicationLedger(spark, f"{path}/sent")
        self.file_states = BatchTable(spark, f"{path}/files", FILE_STATE_SCHEMA)
        if is_batch_table(spark, f"{path}/ledger"):
            self._take_over(BatchTable(spark, f"{path}/ledger"))

    def run(
        self, feed: Feed, landing_dir: str, run_id: str, file_format: str = "parquet"
    ) -> IngestReport:
        """Publish the new polls in ``landing_dir``, a folder of Parquet or JSON Lines files."""
        if not files.exists(self.spark, landing_dir):
            logger.warning("Run %s found no folder %s", run_id, landing_dir)
            return IngestReport(0, {})
        ingest = self._ingest_lines if file_format == "json" else self._ingest_files
        report = ingest(feed, landing_dir, run_id)
        logger.info("Run %s sent %d %s messages", run_id, report.sent, feed.source)
        for path, reason in report.damaged.items():
            logger.warning("Run %s could not read %s: %s", run_id, path, reason)
        return report

    def quarantine(self) -> BatchTable:
        """Return the table of landed JSON lines that could not be parsed."""
        return BatchTable(self.spark, f"{self.path}/quarantine", QUARANTINE_SCHEMA)

    def damaged_files(self) -> DataFrame:
        """Return the files pending retry, each with its last attempted run and failure ``reason``."""
        latest = latest_per_key(self.file_states.read(), ["source", "path"], ["entry"])
        return latest.filter(isnotnull("reason")).select(
            "run", "source", "path", "reason"
        )

    def sent_per_poll(self) -> DataFrame:
        ids = flatten(collect_list("ids"))
        return (
            self.ledger.read()
            .groupBy("source", "fetched_at")
            .agg(
                size(ids).cast("bigint").alias("messages"),
                size(array_distinct(ids)).cast("bigint").alias("distinct_ids"),
            )
        )

    def sent_per_run(self) -> DataFrame:
        message_count = F.sum(size("ids")).alias("messages")
        return self.ledger.read().groupBy("run", "source").agg(message_count)

    def _take_over(self, legacy_ledger: BatchTable) -> None:
        """Migrate a version 0.1 ledger, which was not partitioned by day, unless already done."""
        if not all(
            self.ledger.has_load(batch.name) for batch in legacy_ledger.newest()[-1:]
        ):
            for batch in legacy_ledger.batches():
                self.ledger.append(legacy_ledger.scan([batch]), batch.name)

    def _ingest_lines(self, feed: Feed, landing_dir: str, run_id: str) -> IngestReport:
        sent_counts = []

        def process_batch(lines: DataFrame, load: str) -> None:
            with cached(feed.parse_lines(landed.add_line_numbers(lines))) as parsed:
                self.quarantine().append(landed.quarantine_bad_input(parsed)[1], load)
                sent_counts.append(
                    self._publish(feed, feed.polls_from_lines(parsed), run_id, load)
                )

        stream = landed.stream_lines(self.spark, landing_dir)
        checkpoint = f"{self.path}/checkpoint-{feed.source}"
        start_foreach_batch(
            stream, process_batch, checkpoint, available_now=True
        ).awaitTermination()
        return IngestReport(sum(sent_counts), {})

    def _ingest_files(self, feed: Feed, landing_dir: str, run_id: str) -> IngestReport:
        """Assign files to a load before publishing it, so that a retry sends the same files.

        Each file is read once: the rows read to validate it stay cached until they are published.
        """
        sent = sum(
            self._send_files(feed, run_id, batch.name)
            for batch in self._unfinished(feed)
        )
        new_files, retry_files = self._waiting_files(feed, landing_dir)
        if not new_files and not retry_files:
            return IngestReport(sent, {})

        with ExitStack() as stack:

            def materialize(polls: DataFrame) -> DataFrame:
                stack.enter_context(cached(polls)).count()
                return polls

            read = partial(
                damage.without_damaged,
                self.spark,
                schema=feed.poll_schema,
                work=materialize,
            )
            polls, read_errors = read(new_files)
            repaired, retry_errors = read(retry_files) if retry_files else (None, {})
            read_errors |= retry_errors
            load = self._assign(feed, run_id, [*new_files, *retry_files], read_errors)
            return IngestReport(
                sent + self._publish(feed, polls, run_id, load, repaired), read_errors
            )

    def _waiting_files(
        self, feed: Feed, landing_dir: str
    ) -> tuple[list[Row], list[Row]]:
        """Return the newly landed files, and those that failed every previous read attempt."""
        attempted = (
            self._states(feed)
            .groupBy("path")
            .agg(every(isnotnull("reason")).alias("owed"))
        )
        landed_files = damage.list_landed_files(self.spark, landing_dir).join(
            attempted, "path", "left"
        )
        pending = landed_files.filter("owed IS NOT FALSE").collect()
        return [file for file in pending if not file.owed], [
            file for file in pending if file.owed
        ]

    def _assign(
        self,
        feed: Feed,
        run_id: str,
        input_files: list[Row],
        read_errors: dict[str, str],
    ) -> str:
        """Record each file's status and return the id of the load for the readable files."""
        load = f"{feed.source}-{uuid.uuid4().hex}"
        entry = self.file_states.next_number()
        paths = [file.path for file in input_files]
        states = [
            (entry, run_id, feed.source, path, load, read_errors.get(path))
            for path in paths
        ]
        self.file_states.append(
            self.spark.createDataFrame(states, FILE_STATE_SCHEMA).coalesce(1), load
        )
        if len(self.file_states.current()[1]) >= _COMPACT_EVERY:
            self.file_states.compact()
        return load

    def _states(self, feed: Feed) -> DataFrame:
        return self.file_states.read().filter(col("source") == feed.source)

    def _unfinished(self, feed: Feed) -> list[CommitFolder]:
        """Return the feed's last load if it crashed between file assignment and ledger commit."""
        for list_batches in (self.file_states.newest, self.file_states.batches):
            feed_batches = [
                batch
                for batch in list_batches()
                if batch.name.startswith(f"{feed.source}-")
            ]
            if feed_batches:
                return [
                    batch
                    for batch in feed_batches[-1:]
                    if not self.ledger.has_load(batch.name)
                ]
        return []

    def _send_files(self, feed: Feed, run_id: str, load: str) -> int:
        readable = self.file_states.read_load(load).filter(isnull("reason"))
        failed_reads = self._states(feed).filter(isnotnull("reason"))
        new_paths, repaired_paths = (
            [
                row.path
                for row in readable.join(failed_reads, "path", how)
                .select("path")
                .collect()
            ]
            for how in ("left_anti", "left_semi")
        )
        read = partial(damage.read_files, self.spark, schema=feed.poll_schema)
        return self._publish(
            feed,
            read(new_paths),
            run_id,
            load,
            read(repaired_paths) if repaired_paths else None,
        )

    def _publish(
        self,
        feed: Feed,
        polls: DataFrame,
        run_id: str,
        load: str,
        repaired: DataFrame | None = None,
    ) -> int:
        """Publish listings not yet in the ledger, plus any unsent messages from ``repaired``."""
        if self.ledger.has_load(load):
            return 0
        join_keys = ["fetched_at", "listing"]
        listing = col(feed.listing) if feed.listing else lit(None).cast("string")
        candidates = polls if repaired is None else polls.unionByName(repaired)
        published = self.ledger.before(load, candidates).filter(
            col("source") == feed.source
        )
        polls = join_on_keys(
            polls.withColumn("listing", listing),
            published.select(*join_keys),
            join_keys,
            "anti",
        )
        if repaired is not None:
            polls = polls.unionByName(repaired.withColumn("listing", listing))
        unsent = feed.to_messages(polls.drop("listing"))
        if repaired is not None:
            # A listing split across several files may already be partially published.
            published_ids = published.select("fetched_at", "channel", explode("ids"))
            published_ids = published_ids.toDF("fetched_at", feed.channel, "id")
            unsent = join_on_keys(unsent, published_ids, published_ids.columns, "anti")

        with cached(unsent) as messages:
            sent = publish_messages(messages, self.log, load)
            ids = messages.select(
                "fetched_at",
                listing.alias("listing"),
                col(feed.channel).alias("channel"),
                "id",
            )
            entries = union_all(ids, polls.select(*join_keys).distinct()).groupBy(
                *join_keys, "channel"
            )
            entries = entries.agg(collect_list("id").alias("ids"))
            audit_columns = {"run": lit(run_id), "source": lit(feed.source)}
            self.ledger.append(entries.withColumns(audit_columns), load)
        return sent
