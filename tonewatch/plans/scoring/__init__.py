"""Streaming and batch sentiment scoring of the message log, with related reports."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, count, isnotnull, length, lit

from tonewatch import schemas
from tonewatch.functions.times import QUARTER_HOUR, period_start
from tonewatch.jobs.backfill import DailyResults
from tonewatch.jobs.rejects import read_repaired_results, replay_rejects
from tonewatch.jobs.store import InsertOnlyResults
from tonewatch.operators import results
from tonewatch.operators.dashboard import sentiment_by_source
from tonewatch.operators.messages import decode_messages
from tonewatch.operators.relational import union_all
from tonewatch.plans import inputs
from tonewatch.scoring.verdict import Scorer, classify_text, label_sentiment
from tonewatch.sources.batch_table import BatchTable
from tonewatch.sources.message_log import FolderLog
from tonewatch.sources.tables import read_repartitioned, read_table, get_table_path
from tonewatch.streaming.scoring import ResultStore, start_scoring, store_batch
from tonewatch.workspace import new_scratch_path


def platform_sentiment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode and score the full log in batch, then aggregate by platform and sentiment."""
    messages = results.parse_accepted_messages(
        read_repartitioned(spark, data_dir, "stream_records")
    )
    return sentiment_by_source(
        results.score_messages(messages, inputs.lexicon(spark, data_dir))
    )


def scoring_stream_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Consume the log as a stream, score it with the lexicon, and return the result table."""
    return _score_as_stream(spark, data_dir, inputs.lexicon(spark, data_dir))


def classifier_stream_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the scoring stream with the supplied model, which fails on some texts."""
    return _score_as_stream(spark, data_dir, inputs.classifier(spark, data_dir))


def pretrained_transformer_scoring(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every logged message with the exported transformer and flag rejected records."""
    records = read_repartitioned(spark, data_dir, "stream_records")
    scored = results.score_records(
        records, inputs.load_transformer_scorer(spark, data_dir)
    )
    return scored.select("seq", *schemas.RESULT_FIELDS, "rejected")


def reject_replay_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the scored log, replay repairable rejects, and return each record's final status."""
    store = ResultStore(spark, new_scratch_path(spark, "replayed"))
    records = read_table(spark, data_dir, "stream_records")
    store_batch(records, inputs.lexicon(spark, data_dir), store, "log")
    # The second call simulates the next scheduled run and is a no-op.
    replay_rejects(store)
    replay_rejects(store)
    repaired = read_repaired_results(store).select(
        "seq", lit("repaired").alias("status")
    )
    stored = (
        store.results.read().join(repaired, "seq", "left").fillna({"status": "stored"})
    )
    combined = union_all(
        stored, store.rejects.read().withColumn("status", lit("rejected"))
    )
    return combined.select(
        "seq", "status", "id", "text", "timestamp", "sentiment", "confidence"
    )


def scoring_backfill_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill the full log by arrival day, rebuild the latest day, and aggregate the results."""
    records = read_table(spark, data_dir, "stream_records")
    scorer = inputs.lexicon(spark, data_dir)
    store = DailyResults(spark, new_scratch_path(spark, "backfill"))
    days = store.rebuild(records, scorer)
    if days:
        store.rebuild(records, scorer, first_day=days[-1], last_day=days[-1])
    return (
        store.results()
        .groupBy("arrival_day", "source", "sentiment")
        .agg(
            count("*").alias("docs"),
            avg("confidence").alias("mean_confidence"),
            F.sum(length("text")).alias("text_chars"),
        )
    )


def score_unseen_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score and store only the messages whose id is not already in the archive."""
    store = InsertOnlyResults(spark, new_scratch_path(spark, "unseen"))
    store.know(read_table(spark, data_dir, "scored_archive"), "archive")
    records = read_repartitioned(spark, data_dir, "stream_records")
    store.score_unseen(records, inputs.lexicon(spark, data_dir), "log")
    return store.results.read().select("id", "seq", "source", "sentiment", "confidence")


def result_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store and return the scored messages rejected by the typed store, with their raw values."""
    messages = results.parse_messages(
        read_repartitioned(spark, data_dir, "stream_records")
    )
    _, invalid_messages = results.split_rejects(messages)
    rejects = results.score_messages(invalid_messages, inputs.lexicon(spark, data_dir))
    table = BatchTable(spark, new_scratch_path(spark, "rejects"), schemas.REJECT)
    table.append(rejects, "log")
    return table.read().select(
        "seq", "id", "source", "raw_timestamp", "sentiment", "confidence", "reason"
    )


def classify_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each archived text's raw model label and score, plus its sentiment and confidence."""
    texts = read_repartitioned(spark, data_dir, "scored_archive").select(
        "doc_no", "text"
    )
    return label_sentiment(
        classify_text(texts, inputs.classifier(spark, data_dir))
    ).select(
        "doc_no", "prediction.label", "prediction.score", "sentiment", "confidence"
    )


def scoring_failures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the logged messages that the supplied model fails to score, with their errors."""
    messages = decode_messages(
        read_repartitioned(spark, data_dir, "stream_records"), ("id", "text")
    )
    failed = classify_text(messages, inputs.classifier(spark, data_dir)).filter(
        isnotnull("prediction.error")
    )
    return failed.select(
        "seq", "id", length("text").alias("n_chars"), "prediction.error"
    )


def batch_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the messages read, stored and labelled in each 15-minute batch of the log."""
    scored = results.score_records(
        _with_quarter_hour_batches(spark, data_dir), inputs.classifier(spark, data_dir)
    )
    return results.summarize_batches(scored, "batch_start")


def batch_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score only the first three accepted messages per 15-minute batch and format as log lines."""
    accepted = results.parse_accepted_messages(
        _with_quarter_hour_batches(spark, data_dir), ("id", "text", "timestamp")
    )
    first_rows = results.first_rows_per_batch(accepted, "batch_start")
    lines = results.with_preview_lines(
        results.score_messages(first_rows, inputs.lexicon(spark, data_dir))
    )
    return lines.select("batch_start", "place", "seq", "headline", "excerpt")


def _with_quarter_hour_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    records = read_repartitioned(spark, data_dir, "stream_records")
    return records.withColumn("batch_start", period_start("arrived_at", QUARTER_HOUR))


def _score_as_stream(spark: SparkSession, data_dir: str, scorer: Scorer) -> DataFrame:
    scratch_dir = new_scratch_path(spark, "scoring")
    store = ResultStore(spark, scratch_dir)
    checkpoint = f"{scratch_dir}/checkpoint"
    log = FolderLog(spark, get_table_path(data_dir, "stream_records"))
    records = log.stream(checkpoint, start="earliest", **log.batch_limit())
    start_scoring(
        records, scorer, store, checkpoint, available_now=True
    ).awaitTermination()
    return store.results.read().select("seq", *schemas.RESULT_FIELDS)
