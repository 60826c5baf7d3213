"""Test harness for running streaming jobs batch by batch."""

import os
import time
from pathlib import Path

from pyspark.sql.streaming import StreamingQuery

from tests.support import make_df
from tonewatch import schemas
from tonewatch.sources.batch_table import BatchTable
from tonewatch.sources.message_log import FolderLog
from tonewatch.streaming.scoring import ResultStore, start_scoring


class StreamingHarness:
    """Manage a streaming job's input directories and checkpoint, and simulate lost commits."""

    def __init__(self, spark, base_dir: Path, *feed_schemas: str):
        self.spark = spark
        self.output = str(base_dir / "output")
        self.checkpoint = str(base_dir / "checkpoint")
        self.feeds = [
            BatchTable(spark, str(base_dir / f"feed-{index}"), schema)
            for index, schema in enumerate(feed_schemas or [schemas.LOG_RECORD])
        ]

    def add(self, df, feed_idx: int = 0) -> None:
        self.feeds[feed_idx].append(
            df.coalesce(1), f"load-{self.feeds[feed_idx].next_number()}"
        )

    def log(self, *records: dict) -> None:
        self.add(make_df(self.spark, schemas.LOG_RECORD, *records))

    def backdate_last_load(self, days: int) -> None:
        for file in Path(self.feeds[0].newest()[-1].path).glob("*.parquet"):
            os.utime(file, (time.time() - days * 86400,) * 2)

    def run(self, job) -> StreamingQuery:
        streams = [feed.stream() for feed in self.feeds]
        query = job.start(*streams, checkpoint=self.checkpoint, available_now=True)
        query.awaitTermination()
        return query

    def lose_last_commit(self) -> None:
        """Delete the latest checkpoint commit so that the next run replays that batch.

        This simulates a crash after the job has written its output.
        """
        commits_dir = Path(self.checkpoint, "commits")
        last_batch_id = max(
            int(path.name) for path in commits_dir.iterdir() if path.name.isdigit()
        )
        for name in (str(last_batch_id), f".{last_batch_id}.crc"):
            (commits_dir / name).unlink(missing_ok=True)

    def score(
        self, scorer, start="earliest", checkpoint=None, **options
    ) -> ResultStore:
        store = ResultStore(self.spark, self.output)
        checkpoint = checkpoint or self.checkpoint
        records_df = FolderLog(self.spark, self.feeds[0].path).stream(checkpoint, start)
        start_scoring(
            records_df, scorer, store, checkpoint, True, **options
        ).awaitTermination()
        return store
