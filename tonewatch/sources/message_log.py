"""The message log between the ingest and scoring jobs, backed by a Kafka topic or a directory.

Both backends return ``schemas.LOG_RECORD`` rows, so every job runs on either. Streamed records
also have a ``cursor`` column (directory) or a ``publication`` column (Kafka).
"""

import json
import time
from datetime import date, datetime
from typing import Literal, Protocol
from urllib.parse import urlsplit

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat_ws,
    count,
    current_timestamp,
    explode,
    get,
    lit,
    monotonically_increasing_id,
    sequence,
    sha2,
    struct,
    to_json,
    unix_micros,
    unix_millis,
)

from tonewatch import schemas
from tonewatch.operators.messages import (
    filter_by_arrival_date,
    day_bounds,
    peek_messages,
)
from tonewatch.sources import files
from tonewatch.sources.batch_table import BatchTable
from tonewatch.workspace import new_scratch_path

StartPosition = Literal["earliest", "latest"]

# Reserves the low bits of a Kafka record's sequence number for its partition number.
MAX_KAFKA_PARTITIONS = 1 << 16

BATCH_BYTES_PER_CORE = 64 << 20
BATCH_RECORDS_PER_CORE = 500_000

# The Kafka header holding a message's publication ID, used for deduplication.
PUBLICATION_HEADER = "publication"

# Maps each partition of a topic to an offset.
Offsets = dict[int, int]


class MessageLog(Protocol):
    def turn(self) -> Column:
        """Return a numeric sort key for arrival order. Use ``seq`` as the tiebreaker."""

    def publish(self, records_df: DataFrame, load: str) -> int:
        """Publish each record's ``value``, without a key, and return the number sent."""

    def read(
        self, first_day: date | None = None, last_day: date | None = None
    ) -> DataFrame:
        """Read only the records that arrived in the given UTC date range, or all by default."""

    def peek(self, n: int = 5) -> DataFrame:
        """Return the first ``n`` records with their sizes, without scanning the rest."""

    def backlog(self, cursor: tuple | None) -> int | None:
        """Return the number of unread records after the cursor, or None if unknown."""

    def stream(
        self, checkpoint: str, start: StartPosition = "latest", **options: str
    ) -> DataFrame:
        """Stream the log. ``start`` applies only while ``checkpoint`` has no progress."""

    def batch_limit(self) -> dict[str, str]:
        """Return ``stream`` options that split a backlog into batches small enough to cache."""


class FolderLog:
    """A log stored as Parquet files. Any Parquet table of log records can be read as one.

    Published records also store their poll timestamp alongside the message.
    Concurrent publishers are not supported; use a Kafka topic for those.
    """

    SCHEMA = f"{schemas.LOG_RECORD}, fetched_at timestamp"

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path

    def turn(self) -> Column:
        return col("seq")

    def create(self) -> BatchTable:
        """Return the log's table, creating it if it does not exist."""
        return BatchTable(self.spark, self.path, self.SCHEMA)

    def publish(self, records_df: DataFrame, load: str) -> int:
        """Append the records idempotently: republishing the same load is a no-op."""
        table = self.create()
        if table.has_load(load):
            return 0
        sequenced_df = records_df.withColumns(
            {
                "seq": monotonically_increasing_id() + self._next_seq(table),
                "arrived_at": current_timestamp(),
            }
        )
        table.append(sequenced_df, load, in_order=True)
        return table.read_load(load).count()

    def read(
        self, first_day: date | None = None, last_day: date | None = None
    ) -> DataFrame:
        reader = self.spark.read.schema(self.SCHEMA).option(
            "recursiveFileLookup", "true"
        )
        return filter_by_arrival_date(reader.parquet(self.path), first_day, last_day)

    def peek(self, n: int = 5) -> DataFrame:
        return peek_messages(self.read(), n)

    def backlog(self, cursor: tuple | None) -> int | None:
        """Count unread records. Streams read files in mtime order, so older files are skipped."""
        if cursor is None:
            return None
        recent_df = self.read().filter(self._written_at() >= cursor[0])
        return recent_df.filter(
            (self._written_at() > cursor[0]) | (col("seq") > cursor[1])
        ).count()

    def stream(
        self, checkpoint: str, start: StartPosition = "latest", **options: str
    ) -> DataFrame:
        if not files.exists(self.spark, self.path):
            self.create()
        records_df = files.stream_files(
            self.spark, self.path, schemas.LOG_RECORD, **options
        )
        records_df = records_df.withColumn("cursor", array(self._written_at(), "seq"))
        last_skipped_seq = self._backlog_end(checkpoint, start)
        return (
            records_df
            if last_skipped_seq is None
            else records_df.filter(col("seq") > last_skipped_seq)
        )

    def batch_limit(self) -> dict[str, str]:
        """Return batch limit options. A load may span batches, but its files stay in log order."""
        return get_batch_limit_options(self.spark)

    def _backlog_end(self, checkpoint: str, start: StartPosition) -> int | None:
        """Return the last ``seq`` to skip, computed on first start and saved in the checkpoint."""
        if start not in ("earliest", "latest"):
            raise ValueError(f"start is 'earliest' or 'latest', not {start!r}")
        metadata_path = f"{checkpoint}/log_start.json"
        if files.exists(self.spark, metadata_path):
            return json.loads(files.read_text(self.spark, metadata_path)).get(
                "last_skipped"
            )
        last_skipped_seq = (
            self.read().agg(F.max("seq")).first()[0] if start == "latest" else None
        )
        files.write_text(
            self.spark, metadata_path, json.dumps({"last_skipped": last_skipped_seq})
        )
        return last_skipped_seq

    @staticmethod
    def _written_at() -> Column:
        return unix_millis("_metadata.file_modification_time")

    @staticmethod
    def _next_seq(table: BatchTable) -> int:
        for list_batches in (table.newest, table.batches):
            for batch in reversed(list_batches()):
                max_seq = table.scan([batch]).agg(F.max("seq")).first()[0]
                if max_seq is not None:
                    return max_seq + 1
        return 0


class KafkaLog:
    """A Kafka topic; requires Spark's Kafka connector. The broker creates the topic on first use.

    Delivery is at-least-once: Kafka does not track loads, so a retried task or run resends its
    messages. Each message therefore has a header that is stable across attempts, on which ``read``
    deduplicates within its range. Streams are stateless and leave deduplication to the job; see
    ``streaming.resends``.
    """

    def __init__(
        self,
        spark: SparkSession,
        bootstrap_servers: str,
        topic: str,
        connector: str = "kafka",
    ):
        self.spark = spark
        self.topic = topic
        self.connector = connector
        self.connection = {"kafka.bootstrap.servers": bootstrap_servers}

    def turn(self) -> Column:
        """Order by record timestamp, because offsets are not comparable across partitions."""
        return unix_micros("arrived_at")

    def publish(self, records_df: DataFrame, load: str) -> int:
        content_hash = sha2(to_json(struct(*records_df.columns)), 256)
        publication_id = concat_ws("/", lit(load), "content", "copy").cast("binary")
        header = struct(
            lit(PUBLICATION_HEADER).alias("key"), publication_id.alias("value")
        )
        observation = Observation()
        messages_df = (
            records_df.groupBy("value", content_hash.alias("content"))
            .count()
            .withColumn("copy", explode(sequence(lit(1), "count")))
            .select("value", array(header).alias("headers"))
            .observe(observation, count("*").alias("messages"))
        )
        messages_df.write.save(
            format=self.connector, mode="append", topic=self.topic, **self.connection
        )
        return observation.get["messages"]

    def read(
        self, first_day: date | None = None, last_day: date | None = None
    ) -> DataFrame:
        """Read and deduplicate the records in a date range.

        The broker looks up offsets by timestamp, which needs monotonic times: ``LogAppendTime``.
        """
        start, end = day_bounds(first_day, last_day)
        bounds = {"startingOffsets": "earliest"}
        if start:
            # Treat a partition with no messages since the start timestamp as empty.
            bounds = {
                "startingTimestamp": _to_epoch_millis(start),
                "startingOffsetsByTimestampStrategy": "latest",
            }
        if end:
            bounds["endingTimestamp"] = _to_epoch_millis(end)
        in_range_df = filter_by_arrival_date(self._read(**bounds), first_day, last_day)
        earliest_record = F.min(struct("arrived_at", "seq", "value")).alias("record")
        deduplicated_df = in_range_df.groupBy("publication").agg(earliest_record)
        return deduplicated_df.select("record.seq", "record.arrived_at", "record.value")

    def read_offsets(
        self, start: Offsets | None = None, end: Offsets | None = None
    ) -> DataFrame:
        """Read the records from ``start`` up to ``end``, including duplicates.

        Each bound must cover every partition, or be omitted for the earliest or latest offsets.
        """
        bounds = {
            "startingOffsets": json.dumps({self.topic: start}) if start else "earliest",
            "endingOffsets": json.dumps({self.topic: end}) if end else "latest",
        }
        return self._read(**bounds).drop("publication")

    def peek(self, n: int = 5) -> DataFrame:
        """Return the first ``n`` records, reading at most ``n`` from each partition."""
        # With a limit of one, a batch gets the first record of each non-empty partition.
        second_offsets = self._first_batch_end("earliest", maxOffsetsPerTrigger="1")
        latest_offsets = self._first_batch_end("latest")
        end_offsets = {
            part: min(second_offsets.get(part, end) + n - 1, end)
            for part, end in latest_offsets.items()
        }
        return peek_messages(self.read_offsets(end=end_offsets), n)

    def backlog(self, cursor: tuple | None) -> None:
        """Return None: consumer lag is only available from Spark's streaming progress events."""

    def stream(
        self, checkpoint: str, start: StartPosition = "latest", **options: str
    ) -> DataFrame:
        reader_options = {**self._subscription(), "startingOffsets": start, **options}
        return self._as_records(
            self.spark.readStream.load(format=self.connector, **reader_options)
        )

    def batch_limit(self) -> dict[str, str]:
        """Return batch limit options that also spread each batch across all cores."""
        num_cores = self.spark.sparkContext.defaultParallelism
        return {
            "maxOffsetsPerTrigger": str(num_cores * BATCH_RECORDS_PER_CORE),
            "minPartitions": str(num_cores),
        }

    def _read(self, **bounds: str) -> DataFrame:
        num_cores = str(self.spark.sparkContext.defaultParallelism)
        reader_options = {**self._subscription(), "minPartitions": num_cores, **bounds}
        return self._as_records(
            self.spark.read.load(format=self.connector, **reader_options)
        )

    def _first_batch_end(self, start: StartPosition, **options: str) -> Offsets:
        """Return the end offsets of a new stream's first batch, which is planned but not read.

        This gets the topic's offsets through the connector, so no Kafka client is needed.
        """
        checkpoint = new_scratch_path(self.spark, "offsets")
        writer = self.stream(checkpoint, start, **options).writeStream.foreachBatch(
            lambda *_: None
        )
        query = writer.trigger(processingTime="3650 days").start(
            checkpointLocation=checkpoint
        )
        try:
            while not query.recentProgress and query.isActive:
                time.sleep(0.05)
            if not query.recentProgress:
                raise query.exception() or RuntimeError(
                    f"Got no offsets for {self.topic}"
                )
            [source] = json.loads(query.recentProgress[0].json)["sources"]
        finally:
            query.stop()
            files.remove(self.spark, checkpoint)
        return {
            int(part): offset
            for part, offset in source["endOffset"][self.topic].items()
        }

    def _subscription(self) -> dict[str, str]:
        return {
            **self.connection,
            "subscribe": self.topic,
            "failOnDataLoss": "false",
            "includeHeaders": "true",
        }

    @staticmethod
    def _as_records(kafka_df: DataFrame) -> DataFrame:
        """Convert to log records. ``seq`` is unique per topic and increases within a partition."""
        seq = col("offset") * MAX_KAFKA_PARTITIONS + col("partition")
        publication_headers = F.filter(
            "headers", lambda header: header["key"] == PUBLICATION_HEADER
        )
        publication_id = coalesce(
            get(publication_headers, 0)["value"].cast("string"), seq.cast("string")
        )
        return kafka_df.select(
            seq.alias("seq"),
            col("timestamp").alias("arrived_at"),
            "value",
            publication_id.alias("publication"),
        )


def _to_epoch_millis(instant: datetime) -> str:
    return str(round(1000 * instant.timestamp()))


def get_batch_limit_options(spark: SparkSession) -> dict[str, str]:
    """Return file stream options that keep each batch small enough for the cluster to cache."""
    return {
        "maxBytesPerTrigger": str(
            spark.sparkContext.defaultParallelism * BATCH_BYTES_PER_CORE
        )
    }


def open_log(spark: SparkSession, location: str) -> MessageLog:
    """Open the log at ``kafka://<host:port>[,<host:port>...]/<topic>`` or at a directory path."""
    parsed_url = urlsplit(location)
    if parsed_url.scheme == "kafka":
        return KafkaLog(spark, parsed_url.netloc, parsed_url.path.lstrip("/"))
    return FolderLog(spark, location)
