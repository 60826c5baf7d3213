"""Plans for inspecting and profiling the message log."""

from pyspark.sql import DataFrame, SparkSession

from tonewatch.operators import log_reports, messages
from tonewatch.plans import inputs
from tonewatch.schemas import MESSAGE_FIELDS
from tonewatch.sources.tables import read_repartitioned, read_table


def peek_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first five raw records, to check that producers are publishing."""
    return messages.peek_messages(read_table(spark, data_dir, "stream_records"))


def decode_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode every record into typed columns, including platform-specific fields."""
    platform_fields = (
        "subreddit",
        "score",
        "num_comments",
        "url",
        "query",
        "like_count",
    )
    decoded = messages.decode_platform_messages(
        read_repartitioned(spark, data_dir, "stream_records")
    )
    return decoded.select("seq", "malformed", *MESSAGE_FIELDS, *platform_fields)


def stream_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the log's data quality issues by arrival date."""
    return log_reports.quality_report(
        read_repartitioned(spark, data_dir, "stream_records")
    )


def arrival_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the lag between event time and log arrival time for each platform."""
    return log_reports.arrival_lag(
        read_repartitioned(spark, data_dir, "stream_records")
    )


def message_key_census(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the JSON keys and value types observed in producer payloads."""
    return log_reports.profile_json_keys(
        read_repartitioned(spark, data_dir, "stream_records")
    )


def engagement_by_sentiment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare votes and likes between positive and negative messages."""
    records = read_repartitioned(spark, data_dir, "stream_records")
    return log_reports.engagement_by_sentiment(records, inputs.lexicon(spark, data_dir))
