"""Creating, merging, exporting and indexing the result store."""

import uuid
from datetime import UTC, datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, lit, struct, substring_index

from tonewatch import schemas
from tonewatch.functions.times import utc_day, utc_week
from tonewatch.jobs.erasure import erase_results
from tonewatch.jobs.export import IndexTarget, export_results
from tonewatch.jobs.rescore import ErrorRetry
from tonewatch.jobs.store import CurrentResults, DailyRollup, compact_by_week
from tonewatch.jobs.term_index import TermIndex
from tonewatch.operators.messages import filter_by_arrival_date
from tonewatch.operators.ordered import split_into_ranges
from tonewatch.operators.relational import union_all
from tonewatch.operators.results import (
    parse_accepted_messages,
    score_messages,
    score_records,
)
from tonewatch.plans import inputs
from tonewatch.sources.batch_table import BatchTable
from tonewatch.sources.result_catalog import ensure_result_table, load_documents
from tonewatch.sources.result_table import ResultTable
from tonewatch.sources.search_index import connector
from tonewatch.sources.tables import (
    read_repartitioned,
    read_table,
    repartition_scan,
    repartition_range_scan,
)
from tonewatch.workspace import materialize, new_scratch_path

# Erase all records before the archive's second week and all records by its most active author.
_ERASURE_CRITERIA = datetime(2024, 1, 8, tzinfo=UTC), ["wirefeed_bot"]


def result_table_bootstrap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Create a result table in the catalog, load the archive into it, and count rows by week."""
    table_name = f"results_{uuid.uuid4().hex}"
    path = new_scratch_path(spark, "results")
    ensure_result_table(spark, table_name, path)
    load_documents(read_table(spark, data_dir, "scored_archive"), table_name)
    # Every later job repeats this call at startup, so it must leave an existing table unchanged.
    ensure_result_table(spark, table_name, path)
    return (
        spark.table(table_name)
        .groupBy(utc_week("timestamp").alias("week"))
        .agg(
            count("*").alias("docs"),
            count("id").alias("with_id"),
            F.min("doc_no").alias("first_doc_no"),
            F.max("doc_no").alias("last_doc_no"),
        )
    )


def result_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the scored log into the archived results, keeping one current row per message id."""
    current = CurrentResults(spark, new_scratch_path(spark, "current"))
    current.start_from(read_table(spark, data_dir, "scored_archive"))
    records = read_repartitioned(spark, data_dir, "stream_records")
    current.merge(records, inputs.lexicon(spark, data_dir), load="log")
    return current.read()


def daily_rollup_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a daily rollup of the archive, then merge in the log one arrival week at a time.

    The latest week is submitted twice to simulate a scheduler retry, but is applied only once.
    """
    rollup = DailyRollup(spark, new_scratch_path(spark, "rollup"))
    rollup.merge(read_table(spark, data_dir, "scored_archive"), "archive")
    records = read_table(spark, data_dir, "stream_records")
    scorer = inputs.lexicon(spark, data_dir)
    weeks = sorted(
        row[0] for row in records.select(utc_week("arrived_at")).distinct().collect()
    )
    for week_start in weeks + weeks[-1:]:
        week_df = filter_by_arrival_date(
            records, week_start, week_start + timedelta(days=6)
        )
        messages = parse_accepted_messages(
            repartition_range_scan(week_df), ("text", "source", "timestamp")
        )
        rollup.merge(score_messages(messages, scorer), f"week-{week_start}")
    return rollup.read()


def search_index_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the scored log to an index, retry the latest day, and report the index contents."""
    scratch_dir = new_scratch_path(spark, "export")
    target = IndexTarget(
        connector(spark, f"{scratch_dir}/index"), "results", "messages"
    )
    records = read_table(spark, data_dir, "stream_records")
    scorer = inputs.lexicon(spark, data_dir)

    def score_and_export(batch_df: DataFrame, load_id: str):
        results = score_records(batch_df, scorer)
        return export_results(results, target, f"{scratch_dir}/statuses", load_id)

    statuses = score_and_export(repartition_scan(records), "all").read_load("all")
    latest_day = records.agg(utc_day(F.max("arrived_at"))).first()[0]
    score_and_export(
        repartition_range_scan(filter_by_arrival_date(records, latest_day, latest_day)),
        "retry",
    )

    indexed_docs = (
        target.connect()
        .documents(spark, target.index)
        .groupBy(substring_index("key", ":", -1).cast("bigint").alias("seq"))
        .agg(
            count("*").alias("copies"),
            *[F.max(name).alias(name) for name in ("id", "sentiment", "confidence")],
        )
    )
    return (
        statuses.drop("reason").join(indexed_docs, "seq", "left").fillna(0, ["copies"])
    )


def term_index_build(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build and store an inverted index over the archive, and return its term dictionary."""
    index = TermIndex(spark, new_scratch_path(spark, "terms"))
    index.add(read_repartitioned(spark, data_dir, "scored_archive"), "archive")
    return index.dictionary()


def result_erasure_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store and index the archive, erase its first week and one author, and return the rest."""
    scratch_dir = new_scratch_path(spark, "erasure")
    results = BatchTable(spark, f"{scratch_dir}/results", schemas.DOCUMENT)
    index = TermIndex(spark, f"{scratch_dir}/terms")
    results.append(read_repartitioned(spark, data_dir, "scored_archive"), "archive")
    index.add(results.read(), "archive")
    # The second call simulates the next scheduled run and is a no-op.
    for _ in range(2):
        erase_results(results, index, *_ERASURE_CRITERIA)
    token_counts = index.tokens_per_document().withColumnRenamed(
        "tokens", "index_tokens"
    )
    remaining = (
        results.read().drop("source", "confidence").join(token_counts, "doc_no", "full")
    )
    return remaining.fillna(0, ["index_tokens"])


def named_store_lifecycle_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize a catalog table through SQL after loads, compaction, erasure and retries."""
    table_name = f"results_{uuid.uuid4().hex}"
    table = ResultTable(
        spark, new_scratch_path(spark, "results"), schemas.DOCUMENT, table_name
    )
    archive = read_table(spark, data_dir, "scored_archive")
    is_early = col("timestamp") < datetime(2024, 1, 29, tzinfo=UTC)
    first, second = split_into_ranges(archive.filter(is_early), "doc_no", 2)
    loads = {
        "first": first,
        "second": second,
        "rest": archive.filter(~is_early.eqNullSafe(True)),
    }

    def append_loads(*load_ids: str) -> None:
        for load_id in load_ids:
            table.append(loads[load_id], load_id)

    stages = {
        "loaded": lambda: append_loads("first", "second"),
        "compacted": lambda: compact_by_week(table),
        "appended": lambda: append_loads("rest"),
        "erased": lambda: erase_results(table, None, *_ERASURE_CRITERIA),
        "resent": lambda: append_loads(*loads),
    }
    snapshots = []
    for stage, run_stage in stages.items():
        run_stage()
        stats = spark.sql(
            """SELECT :stage AS stage, source, sentiment, count(*) AS docs,
                count(DISTINCT doc_no) AS distinct_docs, sum(length(text)) AS text_chars,
                max(doc_no) AS last_doc_no
            FROM IDENTIFIER(:name) GROUP BY source, sentiment""",
            {"stage": stage, "name": table_name},
        )
        snapshots.append(materialize(stats, stage))
    return union_all(*snapshots)


def error_rescore_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the archive and its rollup, rescore failed rows, and compare the two tables' counts."""
    scratch_dir = new_scratch_path(spark, "rescored")
    results = ResultTable(spark, f"{scratch_dir}/results", schemas.DOCUMENT)
    rollup = DailyRollup(spark, f"{scratch_dir}/rollup")
    results.append(read_repartitioned(spark, data_dir, "scored_archive"), "archive")
    rollup.merge(results.read(), "archive")
    retry = ErrorRetry(results, rollup, f"{scratch_dir}/corrections")
    scorer = inputs.classifier(spark, data_dir)
    # The second call simulates the next scheduled run and changes nothing.
    retry.run(scorer)
    retry.run(scorer)

    result_stats = (
        results.read()
        .join(retry.recovered().withColumn("mended", lit(True)), "doc_no", "left")
        .groupBy(
            struct(utc_day("timestamp").alias("day"), "source", "sentiment").alias(
                "group"
            )
        )
        .agg(
            count("*").alias("docs"),
            avg("confidence").alias("mean_confidence"),
            count("mended").alias("recovered"),
        )
    )
    rollup_stats = (
        rollup.read().select(struct(*rollup.KEYS), "docs").toDF("group", "rollup_docs")
    )
    return result_stats.join(rollup_stats, "group", "full").select(
        "group.*", "docs", "mean_confidence", "recovered", "rollup_docs"
    )
