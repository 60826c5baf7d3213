"""Result table maintenance: upserts, insert-only loads, rollups and compaction."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_distinct,
    expr,
    isnotnull,
    isnull,
    length,
    lit,
    try_divide,
)

from tonewatch import schemas
from tonewatch.functions.times import utc_day, utc_week
from tonewatch.operators.relational import (
    join_on_keys,
    latest_per_key,
    get_shuffle_partitions,
    top_per_group,
    union_all,
)
from tonewatch.operators.results import parse_accepted_messages, score_messages
from tonewatch.scoring.verdict import Scorer
from tonewatch.sources.batch_table import BatchTable, CompactionResult
from tonewatch.sources.keyed_table import KeyedTable
from tonewatch.sources.result_table import ResultTable
from tonewatch.workspace import cached

logger = logging.getLogger(__name__)


class CurrentResults:
    """The latest result per message id. ``action`` records the last operation on each row.

    The table is bucketed by id, so a merge shuffles only the changes. ``buckets`` is fixed at
    table creation and defaults to the session's number of shuffle partitions.
    """

    def __init__(self, spark: SparkSession, path: str, buckets: int | None = None):
        schema = f"{schemas.RESULT}, action string"
        self.table = KeyedTable(
            spark, path, schema, ["id"], buckets or _default_bucket_count(spark)
        )

    def start_from(self, documents: DataFrame) -> bool:
        """Initialize the table with the latest document per id, unless already initialized."""
        latest = latest_per_key(documents.filter(isnotnull("id")), ["id"], ["doc_no"])
        return self.table.upsert(latest.withColumn("action", lit("kept")), "start")

    def changes(self, records: DataFrame, scorer: Scorer) -> DataFrame:
        """Score the latest accepted record per id and set ``action`` to 'inserted' or 'updated'."""
        messages = parse_accepted_messages(records).filter(isnotnull("id"))
        latest = self.table.versions.alongside(
            latest_per_key(messages, ["id"], ["seq"])
        )
        existing_ids = self.table.read().select("id", lit("updated").alias("action"))
        joined = score_messages(latest, scorer).join(existing_ids, "id", "left")
        return joined.fillna({"action": "inserted"})

    def merge(self, records: DataFrame, scorer: Scorer, load: str) -> bool:
        """Upsert the ``changes`` by id, unless this load was already merged."""
        return self.table.upsert(self.changes(records, scorer), load)

    def read(self) -> DataFrame:
        return self.table.read()


class InsertOnlyResults:
    """An insert-only table that skips messages already scored here or in a registered archive.

    Results and archived ids use the same bucketing, so a run shuffles only the incoming records.
    See ``CurrentResults`` for ``buckets``.
    """

    def __init__(self, spark: SparkSession, path: str, buckets: int | None = None):
        buckets = buckets or _default_bucket_count(spark)
        self.results = ResultTable(
            spark, f"{path}/results", schemas.LOGGED_RESULT, buckets=buckets
        )
        self.archived = ResultTable(
            spark, f"{path}/archived", "id string", buckets=self.results.buckets
        )

    def know(self, archive: DataFrame, load: str) -> bool:
        """Register the ids of archived results, unless this load was already registered."""
        return self.archived.append(
            archive.select("id").filter(isnotnull("id")).distinct(), load
        )

    def unseen(self, records: DataFrame) -> DataFrame:
        """Return the first accepted message for each id that is not already stored or archived."""
        messages = parse_accepted_messages(records).filter(isnotnull("id"))
        pending = self.results.alongside(top_per_group(messages, ["id"], ["seq"], 1))
        for table in (self.archived, self.results):
            # Avoid an anti join: Spark would push it below the deduplication and repartitioning.
            existing_ids = table.read().select("id", lit(True).alias("known"))
            pending = (
                pending.join(existing_ids, "id", "left")
                .filter(isnull("known"))
                .drop("known")
            )
        return pending

    def score_unseen(self, records: DataFrame, scorer: Scorer, load: str) -> int:
        """Score and append only the ``unseen`` messages, and return the number inserted."""
        if not self.results.append(score_messages(self.unseen(records), scorer), load):
            return 0
        inserted_count = self.results.read_load(load).count()
        logger.info("Scored %d unseen messages", inserted_count)
        return inserted_count


class DailyRollup:
    """Document count and mean confidence by event date, source and sentiment.

    Stores sums rather than means, so loads merge incrementally without rereading earlier messages,
    and late-arriving messages are added to the totals for their event date.
    """

    KEYS = ("day", "source", "sentiment")
    COMPACT_EVERY = 32

    def __init__(self, spark: SparkSession, path: str):
        schema = "day date, source string, sentiment string, docs bigint, confidence_sum double"
        self.table = KeyedTable(spark, path, schema, self.KEYS)

    def merge(
        self, results: DataFrame, load: str, withdrawn: DataFrame | None = None
    ) -> bool:
        """Add ``results`` and retract ``withdrawn`` rows, unless this load was already merged.

        Groups whose document count drops to zero are deleted.
        """
        deltas = results.withColumn("docs", lit(1))
        if withdrawn is not None:
            deltas = union_all(deltas, withdrawn.withColumn("docs", lit(-1)))
        derived_cols = {
            "day": utc_day("timestamp"),
            "confidence_sum": expr("docs * confidence"),
        }
        with cached(self._sums(deltas.withColumns(derived_cols))) as delta_sums:
            existing_sums = join_on_keys(
                self.table.read(), delta_sums, self.KEYS, "left_semi"
            )
            totals = self._sums(union_all(existing_sums, delta_sums))
            merged = self.table.upsert(totals, load, deleted=col("docs") == 0)
        if len(self.table.versions.current()[1]) >= self.COMPACT_EVERY:
            self.table.compact()
        return merged

    def read(self) -> DataFrame:
        mean = try_divide("confidence_sum", "docs").alias("mean_confidence")
        return self.table.read().select(*self.KEYS, "docs", mean)

    def _sums(self, df: DataFrame) -> DataFrame:
        sum_exprs = [F.sum(name).alias(name) for name in ("docs", "confidence_sum")]
        return df.groupBy(*self.KEYS).agg(*sum_exprs)


def compact_by_week(results: BatchTable) -> CompactionResult:
    """Compact the table's small files into a few files per week of ``timestamp``."""
    report = results.compact(week=utc_week("timestamp"))
    logger.info(
        "Compacted %d rows from %d files into %d",
        report.rows,
        report.files_before,
        report.files_after,
    )
    return report


def compute_weekly_control_totals(documents: DataFrame) -> DataFrame:
    """Compute totals by week and sentiment that a compaction or migration must preserve."""
    return documents.groupBy(utc_week("timestamp").alias("week"), "sentiment").agg(
        count("*").alias("docs"),
        count_distinct("doc_no").alias("distinct_docs"),
        F.sum(length("text")).alias("text_chars"),
        avg("confidence").alias("mean_confidence"),
    )


def _default_bucket_count(spark: SparkSession) -> int:
    return get_shuffle_partitions(spark.range(0))
