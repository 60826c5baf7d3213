"""Run the full pipeline once: publish polls to the log, score them and store the results."""

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from tonewatch.jobs.ingest import forum_feed, tweet_feed
from tonewatch.scoring.verdict import Scorer
from tonewatch.sources.message_log import FolderLog
from tonewatch.streaming.ingest import ScheduledIngest
from tonewatch.streaming.scoring import ResultStore, start_scoring

logger = logging.getLogger(__name__)


@dataclass(frozen=True)
class RunReport:
    messages_sent: int
    damaged_files: dict[str, str]
    documents_stored: int
    store: ResultStore


def run_end_to_end(
    spark: SparkSession,
    posts_path: str,
    tweet_pages_path: str,
    topics: DataFrame,
    scorer: Scorer,
    path: str,
    run_id: str,
    file_format: str = "parquet",
) -> RunReport:
    """Publish the landed polls to ``<path>/log``, then score that log into ``<path>/store``.

    Reruns are idempotent and process only outstanding work, such as files that were corrupt in
    the previous run.
    """
    log = FolderLog(spark, f"{path}/log")
    ingest = ScheduledIngest(spark, log, f"{path}/ingest")
    forum_report = ingest.run(forum_feed(), posts_path, run_id, file_format)
    tweet_report = ingest.run(tweet_feed(topics), tweet_pages_path, run_id, file_format)
    store = score_log(spark, log, scorer, path)

    sent_count = forum_report.sent + tweet_report.sent
    stored_count = store.results.read().count()
    logger.info(
        "Sent %d messages; the store has %d documents", sent_count, stored_count
    )
    return RunReport(
        sent_count, forum_report.damaged | tweet_report.damaged, stored_count, store
    )


def score_log(
    spark: SparkSession, log: FolderLog, scorer: Scorer, path: str
) -> ResultStore:
    """Score all unprocessed log records and write the results to ``<path>/store``."""
    store = ResultStore(spark, f"{path}/store")
    checkpoint = f"{path}/checkpoint"
    records = log.stream(checkpoint, start="earliest", **log.batch_limit())
    start_scoring(
        records, scorer, store, checkpoint, available_now=True
    ).awaitTermination()
    return store
