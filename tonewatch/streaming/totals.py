"""Streaming aggregate tables: the dashboard, hourly counts, word clouds and alert windows."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, desc, isnotnull, isnull, when, window
from pyspark.sql.streaming import StreamingQuery

from tonewatch import schemas
from tonewatch.functions.fields import label_counts
from tonewatch.functions.times import (
    HOUR,
    QUARTER_HOUR,
    to_micros,
    micros_between,
    period_start,
    utc_day,
)
from tonewatch.operators.keywords import CLOUD_SIZE, document_keywords
from tonewatch.operators.relational import top_per_group, union_all
from tonewatch.operators.results import (
    parse_accepted_messages,
    project_results,
    parse_messages,
)
from tonewatch.scoring.verdict import Scorer, score_sentiment
from tonewatch.sources.batch_table import BatchTable
from tonewatch.sources.keyed_table import KeyedTable
from tonewatch.streaming.expiry import Expiry, with_expiring_day
from tonewatch.streaming.runtime import start_foreach_batch, start_stateful_query
from tonewatch.workspace import cached

_SCORED_FIELDS = ("text", "source", "timestamp")

# Retain old versions of a small table for this many batches, as readers may still be using them.
_RETAINED_STATE_VERSIONS = 16

# A few rows per platform and hour fit in Spark's default state store, which commits faster.
_SMALL_STATE_CONF = {}


class LiveDashboard:
    """Running document count, mean confidence and latest timestamp per platform and sentiment."""

    def __init__(self, spark: SparkSession, path: str):
        schema = "source string, sentiment string, docs bigint, mean_confidence double, latest timestamp"
        self.table = BatchTable(spark, path, schema)

    def start(
        self, results: DataFrame, checkpoint: str, available_now: bool = False
    ) -> StreamingQuery:
        totals_df = results.groupBy("source", "sentiment").agg(
            count("*").alias("docs"),
            avg("confidence").alias("mean_confidence"),
            F.max("timestamp").alias("latest"),
        )

        def write_batch(batch_df: DataFrame, load: str) -> None:
            self.table.replace(batch_df, keep=_RETAINED_STATE_VERSIONS)

        return start_foreach_batch(
            totals_df, write_batch, checkpoint, available_now, "complete"
        )

    def read(self) -> DataFrame:
        return self.table.read()


class HourlySentiment:
    """Sentiment counts per platform and event-time hour. Each batch upserts the hours it changed.

    There is no watermark, so a message updates its hour no matter how late it arrives. The state
    holds one small row per platform and hour.
    """

    def __init__(self, spark: SparkSession, path: str, scorer: Scorer):
        schema = (
            "hour_start timestamp, source string, "
            "docs bigint, positive bigint, negative bigint, neutral bigint"
        )
        self.table = KeyedTable(spark, path, schema, ["hour_start", "source"])
        self.scorer = scorer

    def start(
        self, records: DataFrame, checkpoint: str, available_now: bool = False
    ) -> StreamingQuery:
        timestamped_df = parse_messages(records, _SCORED_FIELDS).filter(
            isnotnull("timestamp")
        )
        counts_df = (
            score_sentiment(timestamped_df, self.scorer)
            .groupBy(period_start("timestamp", HOUR).alias("hour_start"), "source")
            .agg(
                count("*").alias("docs"),
                *label_counts("positive", "negative", "neutral"),
            )
        )
        write_batch = self.table.upsert
        return start_stateful_query(
            counts_df,
            write_batch,
            checkpoint,
            available_now,
            "update",
            _SMALL_STATE_CONF,
        )

    def read(self) -> DataFrame:
        return self.table.read()


class DailyWordCloud:
    """The most frequent keywords per arrival day.

    Keyword counts are a streaming aggregate, so late records are still counted. Counts never
    decrease, so a day's new top N is a subset of its previous top N and the keywords updated by
    the batch. The table stores only each day's top N, and each batch replaces it atomically.

    If ``expiry`` is set, a day's counts are evicted from state that long after the day ends, and
    its word cloud becomes final.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        stop_words: DataFrame,
        size: int = CLOUD_SIZE,
        expiry: Expiry | None = None,
    ):
        schema = "arrival_day date, keyword string, docs bigint, rank int"
        self.table = BatchTable(spark, path, schema)
        self.stop_words = stop_words
        self.size = size
        self.expiry = expiry

    def start(
        self, records: DataFrame, checkpoint: str, available_now: bool = False
    ) -> StreamingQuery:
        results_df = project_results(
            parse_accepted_messages(records, ("text", "timestamp"))
        )
        dated_df = results_df.withColumn("arrival_day", utc_day("arrived_at"))
        day_cols = ["arrival_day"]
        if self.expiry:
            dated_df = with_expiring_day(dated_df, "arrived_at", self.expiry)
            day_cols = ["day", *day_cols]
        keywords_df = document_keywords(
            dated_df.select(*day_cols, "text"), self.stop_words, day_cols
        )
        counts_df = (
            keywords_df.groupBy(*day_cols, "keyword")
            .agg(count("*").alias("docs"))
            .drop("day")
        )
        return start_stateful_query(
            counts_df, self._refresh, checkpoint, available_now, "update"
        )

    def read(self) -> DataFrame:
        return self.table.read()

    def _refresh(self, updates_df: DataFrame, load: str) -> bool:
        order_by = [desc("docs"), "keyword"]
        merged_df = (
            top_per_group(updates_df, ["arrival_day"], order_by, self.size)
            .unionByName(self.table.read())
            .repartition("arrival_day")
            .groupBy("arrival_day", "keyword")
            .agg(F.max("docs").alias("docs"))
        )
        self.table.replace(
            top_per_group(merged_df, ["arrival_day"], order_by, self.size),
            _RETAINED_STATE_VERSIONS,
        )
        return True


class NegativeShareAlerts:
    """Each platform's share of negative messages in one-hour windows sliding every 15 minutes.

    A record is counted only if it arrives between 0 and ``max_lateness`` after its event time.
    The check uses the record's own arrival time rather than a watermark, so the result does not
    depend on micro-batch boundaries. Rejected records are quarantined in ``set_aside``.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        scorer: Scorer,
        max_lateness: timedelta = timedelta(hours=6),
        min_docs: int = 5,
    ):
        schema = "window_start timestamp, source string, docs bigint, negative bigint"
        self.windows = KeyedTable(
            spark, f"{path}/windows", schema, ["window_start", "source"]
        )
        self.set_aside = BatchTable(
            spark, f"{path}/set_aside", f"{schemas.LOG_RECORD}, reason string"
        )
        self.scorer = scorer
        self.patience = max_lateness
        self.min_docs = min_docs

    def start(
        self, records: DataFrame, checkpoint: str, available_now: bool = False
    ) -> StreamingQuery:
        lag_micros = micros_between("timestamp", "arrived_at")
        rejection_reason = (
            when(lag_micros.isNull(), "no valid time")
            .when(lag_micros < 0, "ahead of its arrival")
            .when(lag_micros > to_micros(self.patience), "too late")
        )
        flagged_df = parse_messages(records, _SCORED_FIELDS).withColumn(
            "reason", rejection_reason
        )
        quarter_hour_start = period_start("timestamp", QUARTER_HOUR)
        window_counts_df = (
            score_sentiment(flagged_df.filter(isnull("reason")), self.scorer)
            .withColumn(
                "window_start",
                window(quarter_hour_start, "1 hour", "15 minutes")["start"],
            )
            .groupBy("window_start", "source")
            .agg(count("*").alias("docs"), *label_counts("negative"))
        )
        rejected_df = flagged_df.filter(isnotnull("reason")).select(
            *self.set_aside.schema.names
        )
        combined_df = union_all(window_counts_df, rejected_df)
        return start_stateful_query(
            combined_df,
            self._store,
            checkpoint,
            available_now,
            "update",
            _SMALL_STATE_CONF,
        )

    def read(self) -> DataFrame:
        doc_count = col("docs")
        negative_count = col("negative")
        is_alert = (doc_count >= self.min_docs) & (2 * negative_count > doc_count)
        return self.windows.read().withColumns(
            {"negative_share": negative_count / doc_count, "alert": is_alert}
        )

    def _store(self, batch_df: DataFrame, load: str) -> bool:
        with cached(batch_df):
            self.set_aside.append(batch_df.filter(isnotnull("reason")), load)
            return self.windows.upsert(batch_df.filter(isnull("reason")), load)
