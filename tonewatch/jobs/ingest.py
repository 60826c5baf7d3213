"""Publish polled posts and tweets to the message log."""

import logging
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, col, from_json, inline

from tonewatch import schemas
from tonewatch.operators import ingest
from tonewatch.operators.messages import encode_messages
from tonewatch.sources import damage, landed
from tonewatch.sources.message_log import FolderLog, MessageLog

logger = logging.getLogger(__name__)


@dataclass(frozen=True)
class Feed:
    """The schemas, parser and message transform for one platform's polls.

    ``channel`` is the message field that holds the community or topic. ``listing`` is an optional
    column that splits a poll into groups that are ranked independently and may arrive separately.
    """

    source: str
    channel: str
    listing: str | None
    poll_schema: str
    message_schema: str
    parse_lines: Callable[[DataFrame], DataFrame]
    to_messages: Callable[[DataFrame], DataFrame]

    def polls_from_lines(self, parsed_lines: DataFrame) -> DataFrame:
        """Return the valid lines as polls, using the line number as the tweet page number."""
        valid_lines, _ = landed.quarantine_bad_input(parsed_lines)
        return valid_lines.withColumnRenamed("line_no", "page_no")

    def read(
        self, spark: SparkSession, path: str, file_format: str = "parquet"
    ) -> DataFrame:
        """Read polls from a Parquet table or a JSON Lines folder, skipping invalid lines."""
        if file_format == "json":
            return self.polls_from_lines(
                self.parse_lines(landed.read_lines(spark, path))
            )
        return spark.read.load(
            path, file_format, self.poll_schema, recursiveFileLookup=True
        )


@dataclass(frozen=True)
class IngestReport:
    """The number of messages published and the read error for each skipped file."""

    sent: int
    damaged: dict[str, str]


def forum_feed(
    communities: Sequence[str] = ingest.COMMUNITIES, limit: int = ingest.PER_POLL_LIMIT
) -> Feed:
    """Build a feed of the top ``limit`` posts per poll and community."""
    to_messages = partial(ingest.forum_messages, communities=communities, limit=limit)
    return Feed(
        ingest.FORUM_SOURCE,
        "subreddit",
        "subreddit",
        schemas.POST,
        schemas.FORUM_MESSAGE,
        landed.parse_post_lines,
        to_messages,
    )


def tweet_feed(topics: DataFrame, limit: int = ingest.PER_POLL_LIMIT) -> Feed:
    """Build a feed of the latest ``limit`` tweets per poll and topic."""
    to_messages = partial(ingest.tweet_messages, topics=topics, limit=limit)
    return Feed(
        ingest.TWEET_SOURCE,
        "query",
        None,
        schemas.TWEET_PAGE,
        schemas.TWEET_MESSAGE,
        landed.parse_tweet_lines,
        to_messages,
    )


def publish_messages(messages: DataFrame, log: MessageLog, load: str) -> int:
    """Publish each message as a JSON object and return the number sent."""
    return log.publish(encode_messages(messages, keep=["fetched_at"]), load)


def run_ingest(feed: Feed, polls: DataFrame, log: MessageLog, load: str) -> int:
    """Convert the polls to messages, publish them and return the number sent."""
    sent_count = publish_messages(feed.to_messages(polls), log, load)
    logger.info("Sent %d %s messages", sent_count, feed.source)
    return sent_count


def ingest_files(
    spark: SparkSession, feed: Feed, path: str, log: MessageLog, load: str
) -> IngestReport:
    """Publish polls from the Parquet files at or below ``path``, skipping corrupt files.

    This job is stateless. Use ``streaming.ingest.ScheduledIngest`` to backfill repaired files.
    """
    input_files = damage.list_landed_files(spark, path).collect()
    publish = partial(run_ingest, feed, log=log, load=load)
    report = IngestReport(
        *damage.without_damaged(spark, input_files, feed.poll_schema, publish)
    )
    for corrupt_file, reason in report.damaged.items():
        logger.warning("Left out %s: %s", corrupt_file, reason)
    return report


def read_published_messages(feed: Feed, log: FolderLog) -> DataFrame:
    """Read and deserialize the feed's messages from the log, with their poll timestamps."""
    message = from_json(col("value").cast("string"), feed.message_schema)
    records = log.read().select("fetched_at", inline(array(message)))
    return records.filter(col("source") == feed.source)
