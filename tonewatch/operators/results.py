"""Transform log records into typed, scored results and compute per-batch reports."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count_if, isnotnull, isnull, lit, when

from tonewatch.functions.fields import format_excerpt, format_preview
from tonewatch.functions.text import truncate_text
from tonewatch.functions.times import parse_timestamp
from tonewatch.operators.messages import decode_messages
from tonewatch.operators.relational import latest_per_key, top_per_group, with_computed
from tonewatch.schemas import MESSAGE_FIELDS
from tonewatch.scoring.verdict import CONFIDENCE_THRESHOLD, Scorer, score_sentiment

STORED_TEXT_CHARS = 500
PREVIEW_ROWS = 3

_LABELS = ("positive", "neutral", "negative")
BATCH_COUNTS = (
    "found",
    "indexed",
    *_LABELS,
    "blank",
    "score_errors",
    "write_errors",
    "errors",
)

REJECT_REASON = "timestamp is not an ISO 8601 date and time"


def parse_messages(
    records: DataFrame, fields: Sequence[str] = MESSAGE_FIELDS
) -> DataFrame:
    """Decode log records and parse their timestamps.

    ``timestamp`` holds the parsed value and ``raw_timestamp`` the original string. ``rejected``
    flags messages with a non-null but invalid timestamp, which the typed store does not accept.
    """
    decoded = decode_messages(records, fields).withColumnRenamed(
        "timestamp", "raw_timestamp"
    )
    parsed = with_computed(decoded, timestamp=parse_timestamp(col("raw_timestamp")))
    return parsed.withColumn(
        "rejected", isnotnull("raw_timestamp") & isnull("timestamp")
    )


def parse_accepted_messages(
    records: DataFrame, fields: Sequence[str] = MESSAGE_FIELDS
) -> DataFrame:
    """Parse records and drop rejects. Malformed messages and null timestamps are kept."""
    return parse_messages(records, fields).filter(~col("rejected"))


def project_results(scored: DataFrame, max_chars: int = STORED_TEXT_CHARS) -> DataFrame:
    """Truncate text for storage. Call after scoring, which reads a slightly longer prefix."""
    return scored.withColumn(
        "text", coalesce(truncate_text("text", max_chars), lit(""))
    )


def score_messages(
    messages: DataFrame, scorer: Scorer, threshold: float = CONFIDENCE_THRESHOLD
) -> DataFrame:
    """Score the sentiment of decoded messages and truncate their text for storage."""
    return project_results(score_sentiment(messages, scorer, threshold=threshold))


def score_records(
    records: DataFrame, scorer: Scorer, threshold: float = CONFIDENCE_THRESHOLD
) -> DataFrame:
    """Parse and score every log record, including rejects. Only rejects keep the raw value."""
    messages = parse_messages(records).withColumn(
        "value", when(col("rejected"), col("value"))
    )
    return score_messages(messages, scorer, threshold)


def split_rejects(results: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split results into (accepted, rejected), adding a ``reason`` to the rejected rows."""
    rejects = results.filter("rejected").withColumn("reason", lit(REJECT_REASON))
    return results.filter(~col("rejected")), rejects


def batch_counts() -> list[Column]:
    """Return aggregate expressions for the batch metrics named in ``BATCH_COUNTS``.

    Label counts include rejected records. Blank texts are stored as neutral but counted
    separately. A record with both a scoring error and a write error counts twice in ``errors``.
    """
    sentiment = col("sentiment")
    blank = col("is_blank")
    rejected = col("rejected")
    error_counts = count_if(sentiment == "error"), count_if(rejected)
    counts = (
        F.count("*"),
        count_if(~rejected),
        *[count_if(~blank & (sentiment == label)) for label in _LABELS],
        count_if(blank),
        *error_counts,
        error_counts[0] + error_counts[1],
    )
    return [count.alias(name) for count, name in zip(counts, BATCH_COUNTS, strict=True)]


def summarize_batches(results: DataFrame, *batch_cols: str) -> DataFrame:
    """Compute ``batch_counts`` for each batch."""
    return results.groupBy(*batch_cols).agg(*batch_counts())


def first_rows_per_batch(
    accepted: DataFrame, batch_col: str, n: int = PREVIEW_ROWS
) -> DataFrame:
    """Return the first ``n`` rows of each batch in log order, with their rank as ``place``."""
    return top_per_group(accepted, [batch_col], ["seq"], n).withColumnRenamed(
        "rank", "place"
    )


def with_preview_lines(results: DataFrame) -> DataFrame:
    """Add the ``headline`` and ``excerpt`` columns used to log a preview of each result."""
    headline = format_preview(col("id"), col("sentiment"), col("confidence"))
    return results.withColumns(
        {"headline": headline, "excerpt": format_excerpt(col("text"))}
    )


def latest_documents(documents: DataFrame) -> DataFrame:
    """Deduplicate by ``id``, keeping the latest document. Rows with a null id are all kept."""
    return latest_per_key(
        documents, ["id", when(isnull("id"), col("doc_no"))], ["doc_no"]
    )
