"""A fake Spark Kafka connector that honours offset and timestamp bounds and records requests.

The broker is simulated by a directory, with the topic stored in it as a JSON file.
"""

import json
import uuid
from collections import Counter
from datetime import UTC, datetime
from pathlib import Path

from pyspark.sql import SparkSession
from pyspark.sql.datasource import (
    DataSource,
    DataSourceReader,
    DataSourceStreamReader,
    DataSourceWriter,
    InputPartition,
    WriterCommitMessage,
)

from tonewatch.sources.message_log import KafkaLog

CONNECTOR = "StandIn"
PARTITIONS = 3


class FakeTopic:
    """A file-backed Kafka topic that tests populate and read through ``log``."""

    def __init__(
        self, spark: SparkSession, broker_dir: Path, first_offsets=(0,) * PARTITIONS
    ):
        self.folder = broker_dir
        self.content = [{"first": offset, "entries": []} for offset in first_offsets]
        self.log = KafkaLog(spark, str(broker_dir), "messages", CONNECTOR)
        broker_dir.mkdir(exist_ok=True)
        self._save()

    def add(
        self, partition: int, timestamp: datetime, message: dict, publication_id=None
    ) -> None:
        entry = round(1000 * timestamp.timestamp()), json.dumps(message), publication_id
        self.content[partition]["entries"].append(entry)
        self._save()

    def fetched(self) -> Counter:
        """Return how many times Spark fetched each (partition, offset)."""
        fetches = [
            json.loads(path.read_text()) for path in self.folder.glob("fetched-*")
        ]
        return Counter(tuple(position) for fetch in fetches for position in fetch)

    def options(self) -> dict:
        """Return the options of the most recent batch read."""
        return json.loads((self.folder / "options").read_text())

    def sent(self) -> list[dict]:
        return [
            row
            for path in self.folder.glob("sent-*")
            for row in json.loads(path.read_text())
        ]

    def _save(self) -> None:
        (self.folder / "messages").write_text(json.dumps(self.content))


def register_connector(spark: SparkSession) -> None:
    """Register the fake connector, using local classes so they are pickled by value for workers."""

    class Broker:
        def __init__(self, options):
            self.options = {key.lower(): value for key, value in options.items()}
            self.folder = Path(options["kafka.bootstrap.servers"])

        def content(self):
            return json.loads((self.folder / "messages").read_text())

        def offsets(self, bound: str, default: str) -> dict:
            timestamp, spec = (
                self.options.get(bound + kind) for kind in ("timestamp", "offsets")
            )
            assert (
                timestamp is None or spec is None
            ), "A bound is a time or offsets, not both"
            if spec and spec.startswith("{"):
                return json.loads(spec)["messages"]
            cutoff_ms = float(
                timestamp or {"earliest": "-inf", "latest": "inf"}[spec or default]
            )
            return {
                str(part_id): part["first"]
                + sum(entry[0] < cutoff_ms for entry in part["entries"])
                for part_id, part in enumerate(self.content())
            }

        def ranges(self, start, end):
            return [
                InputPartition((int(part_id), start[part_id], end[part_id]))
                for part_id in end
            ]

        def read(self, partition):
            part_id, start, end = partition.value
            part = self.content()[part_id]
            positions = [(part_id, n) for n in range(start, end)]
            (self.folder / f"fetched-{uuid.uuid4()}").write_text(json.dumps(positions))
            for _, offset in positions:
                timestamp_ms, value, publication_id = part["entries"][
                    offset - part["first"]
                ]
                timestamp = datetime.fromtimestamp(timestamp_ms / 1000, UTC)
                headers = publication_id and [("publication", publication_id.encode())]
                yield part_id, offset, timestamp, value.encode(), headers

    class Reader(Broker, DataSourceReader):
        def partitions(self):
            (self.folder / "options").write_text(json.dumps(self.options))
            start = self.offsets("starting", "earliest")
            end = self.offsets("ending", "latest")
            return self.ranges(start, end)

    class StreamReader(Broker, DataSourceStreamReader):
        def initialOffset(self):
            return {"messages": self.offsets("starting", "latest")}

        def latestOffset(self):
            """Apply any rate limit to the first batch, allowing each partition at least one row."""
            start = self.initialOffset()["messages"]
            end = self.offsets("ending", "latest")
            limit = max(
                int(self.options.get("maxoffsetspertrigger", 10**9)) // len(end), 1
            )
            return {
                "messages": {
                    part_id: min(end[part_id], start[part_id] + limit)
                    for part_id in end
                }
            }

        def partitions(self, start, end):
            return self.ranges(start["messages"], end["messages"])

    class Writer(Broker, DataSourceWriter):
        def write(self, records):
            payload = json.dumps(
                [record.asDict(True) for record in records], default=bytes.decode
            )
            (self.folder / f"sent-{uuid.uuid4()}").write_text(payload)
            return WriterCommitMessage()

    class StandIn(DataSource):
        def schema(self):
            return (
                "partition int, offset bigint, timestamp timestamp, value binary, "
                "headers array<struct<key: string, value: binary>>"
            )

        def streamReader(self, schema):
            return StreamReader(self.options)

        def reader(self, schema):
            return Reader(self.options)

        def writer(self, schema, overwrite):
            return Writer(self.options)

    spark.dataSource.register(StandIn)
