"""Plans that ingest poller output into the message log."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr, lit

from tonewatch.functions.fields import like_count
from tonewatch.jobs import landing
from tonewatch.jobs.end_to_end import score_log
from tonewatch.jobs.ingest import (
    Feed,
    forum_feed,
    ingest_files,
    read_published_messages,
    tweet_feed,
)
from tonewatch.operators import forum, ingest
from tonewatch.operators.dashboard import sentiment_by_source
from tonewatch.operators.relational import union_all
from tonewatch.plans import inputs
from tonewatch.sources import landed
from tonewatch.sources.message_log import FolderLog
from tonewatch.sources.tables import read_repartitioned, read_table, get_table_path
from tonewatch.workspace import new_scratch_path


def forum_ingest_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the top posts of the monitored communities and read them back from the log."""
    return _publish(spark, forum_feed(), get_table_path(data_dir, "forum_posts"))


def tweet_ingest_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the latest tweets on the default topics and read them back from the log."""
    feed = tweet_feed(inputs.read_default_topics(spark, data_dir))
    messages = _publish(spark, feed, get_table_path(data_dir, "tweet_pages"))
    metric_entries = expr(
        "transform(sort_array(map_entries(metrics)), e -> e.key || '=' || e.value)"
    )
    return messages.withColumn("metrics", metric_entries)


def end_to_end_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish both feeds, score the log as a stream, and aggregate by platform and sentiment."""
    work_dir = new_scratch_path(spark, "service")
    topics = inputs.read_default_topics(spark, data_dir)
    log = FolderLog(spark, f"{work_dir}/log")
    for feed, table in (
        (forum_feed(), "forum_posts"),
        (tweet_feed(topics), "tweet_pages"),
    ):
        ingest_files(spark, feed, get_table_path(data_dir, table), log, load=table)
    store = score_log(spark, log, inputs.lexicon(spark, data_dir), work_dir)
    return sentiment_by_source(store.documents())


def landed_posts_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the landed post lines and return each line's status: loaded or quarantined."""
    lines = read_repartitioned(spark, data_dir, "landed_lines").filter("feed = 'posts'")
    loaded, quarantined = _read_load_statuses(
        landing.load_posts(lines, new_scratch_path(spark, "posts"), "landed")
    )
    return union_all(loaded, quarantined)


def landed_tweets_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the landed search responses and return one row per loaded tweet or quarantined line."""
    lines = read_repartitioned(spark, data_dir, "landed_lines").filter(
        "feed = 'tweets'"
    )
    tables = landing.load_tweets(lines, new_scratch_path(spark, "tweets"), "landed")
    return union_all(*_read_load_statuses(tables)).select(
        "line_no",
        "position",
        "status",
        "fetched_at",
        "id",
        "text",
        "created_at",
        "author_id",
        "lang",
        "is_retweet",
        like_count("public_metrics").alias("like_count"),
    )


def quarantine_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the invalid lines in each affected landed file, to help identify a failing poller."""
    lines = read_repartitioned(spark, data_dir, "landed_lines")
    parsed = union_all(
        landed.parse_post_lines(lines.filter("feed = 'posts'")).select(
            "file_name", "reason"
        ),
        landed.parse_tweet_lines(lines.filter("feed = 'tweets'")).select(
            "file_name", "reason"
        ),
    )
    return landed.build_quarantine_report(parsed)


def union_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union the full history of posts and tweets into one table of messages."""
    return ingest.union_messages(*_read_polls(spark, data_dir))


def ingest_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the messages that each platform's ingest publishes."""
    posts, pages = _read_polls(spark, data_dir)
    tweets = ingest.tweet_messages(pages, inputs.read_default_topics(spark, data_dir))
    return ingest.ingest_counts(ingest.forum_messages(posts), tweets)


def ingest_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the posts and tweets remaining after each ingest rule."""
    return ingest.ingest_funnel(
        *_read_polls(spark, data_dir), inputs.read_default_topics(spark, data_dir)
    )


def poll_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find missed runs in the 15-minute polling schedule."""
    return forum.find_poll_gaps(*_read_polls(spark, data_dir))


def _read_polls(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    return read_table(spark, data_dir, "forum_posts"), read_table(
        spark, data_dir, "tweet_pages"
    )


def _publish(spark: SparkSession, feed: Feed, polls: str) -> DataFrame:
    log = FolderLog(spark, new_scratch_path(spark, "log"))
    ingest_files(spark, feed, polls, log, load="history")
    return read_published_messages(feed, log)


def _read_load_statuses(tables: landing.LandedTables) -> tuple[DataFrame, DataFrame]:
    loaded = tables.loaded.read()
    return (
        loaded.select("line_no", lit("loaded").alias("status"), *loaded.columns[1:]),
        tables.quarantine.read().select("line_no", lit("quarantined").alias("status")),
    )
