"""Dashboard metrics computed from stored results.

Every stored row counts as a document, even if a message was polled and stored more than once. All
queries aggregate before shuffling, and window functions run only on the small aggregated output.
"""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    collect_list,
    concat_ws,
    count,
    count_distinct,
    count_if,
    desc,
    explode,
    floor,
    grouping,
    isnotnull,
    isnull,
    least,
    lit,
    map_from_entries,
    sequence,
    struct,
    try_divide,
    when,
)

from tonewatch.functions.fields import label_counts
from tonewatch.functions.times import HOUR, period_start, utc_week
from tonewatch.operators.keywords import CLOUD_SIZE, top_keywords
from tonewatch.operators.relational import (
    row_count,
    share_within,
    top_per_group,
    union_all,
)
from tonewatch.operators.results import latest_documents
from tonewatch.workspace import materialize

SAMPLE_ID_PREFIX = "sample_"
KEYWORD_FIELDS = ("source", "sentiment", "user_id")
CUBE_DIMENSIONS = ("week", "source", "sentiment")


def count_results(documents: DataFrame) -> DataFrame:
    """Return a single row with the number of stored documents."""
    return documents.agg(count("*").alias("docs"))


def distribution(documents: DataFrame, field: str) -> DataFrame:
    """Return the document count and share for each value of ``field``."""
    counts = documents.groupBy(field).agg(count("*").alias("docs"))
    return counts.withColumn("share", try_divide("docs", row_count(documents)))


def sentiment_by_source(results: DataFrame) -> DataFrame:
    """Compute the sentiment distribution of each source."""
    counts = results.groupBy("source", "sentiment").agg(
        count("*").alias("docs"),
        count_distinct("id").alias("messages"),
        avg("confidence").alias("mean_confidence"),
    )
    share = share_within("docs", "source").alias("share")
    return counts.select(
        "source", "sentiment", "docs", "messages", share, "mean_confidence"
    )


def source_breakdown(documents: DataFrame) -> DataFrame:
    """Return label counts, sample document count, share and net sentiment per source."""
    counts = documents.groupBy("source").agg(
        count("*").alias("docs"),
        *label_counts("positive", "negative", "neutral"),
        count_if(col("sentiment") == "error").alias("errors"),
        count_if(col("id").startswith(SAMPLE_ID_PREFIX)).alias("sample_docs"),
    )
    return counts.withColumns(
        {
            "share": try_divide("docs", row_count(documents)),
            "net": (col("positive") - col("negative")) / col("docs"),
        }
    )


def dashboard_panels(
    documents: DataFrame, stop_words: DataFrame, k: int = CLOUD_SIZE
) -> DataFrame:
    """Build the 'total', 'sentiment', 'source' and 'keyword' panels as one long-format table."""
    by_field = documents.groupingSets(
        [["sentiment"], ["source"]], "sentiment", "source"
    ).agg(
        when(grouping("source") == 0, "source").otherwise("sentiment").alias("panel"),
        count("*").alias("docs"),
    )
    panels = union_all(
        count_results(documents).selectExpr(
            "'total' AS panel", "'all' AS item", "docs"
        ),
        by_field.selectExpr("panel", "coalesce(sentiment, source) AS item", "docs"),
        top_keywords(documents, stop_words, k).selectExpr(
            "'keyword' AS panel", "keyword AS item", "docs"
        ),
    )
    return panels.withColumn("share", try_divide("docs", row_count(documents)))


def dashboard_cube(documents: DataFrame) -> DataFrame:
    """Build a cube of document count, author count and mean confidence by week, source and label.

    ``grouped_by`` lists a row's grouping dimensions, distinguishing totals from null-valued groups.
    Documents are pre-aggregated per author and cell so that the cube expands fewer rows.
    """
    per_author = (
        documents.withColumn("week", utc_week("timestamp"))
        .groupBy(*CUBE_DIMENSIONS, "user_id")
        .agg(count("*").alias("docs"), F.sum("confidence").alias("confidence"))
    )
    grouped_dimensions = [when(grouping(name) == 0, name) for name in CUBE_DIMENSIONS]
    cube = per_author.cube(*CUBE_DIMENSIONS).agg(
        concat_ws(",", *grouped_dimensions).alias("grouped_by"),
        F.sum("docs").alias("docs"),
        count_distinct("user_id").alias("authors"),
        (F.sum("confidence") / F.sum("docs")).alias("mean_confidence"),
    )
    return cube.select(
        "grouped_by", *CUBE_DIMENSIONS, "docs", "authors", "mean_confidence"
    )


def sentiment_timeline(documents: DataFrame, interval: timedelta = HOUR) -> DataFrame:
    """Count documents per ``period_start`` and label, with each label's share of the period."""
    counts = (
        documents.filter(isnotnull("timestamp"))
        .groupBy(period_start("timestamp", interval).alias("period_start"), "sentiment")
        .agg(count("*").alias("docs"))
    )
    return counts.withColumn("share", share_within("docs", "period_start"))


def confidence_stats(
    documents: DataFrame, fields: Sequence[str] = KEYWORD_FIELDS
) -> DataFrame:
    """Compute min, mean and max confidence for each value of each field in a single scan."""
    return (
        documents.unpivot("confidence", list(fields), "field", "value")
        .groupBy("field", "value")
        .agg(
            count("*").alias("docs"),
            F.min("confidence").alias("min_confidence"),
            avg("confidence").alias("mean_confidence"),
            F.max("confidence").alias("max_confidence"),
        )
    )


def confidence_histogram(documents: DataFrame, bins: int = 20) -> DataFrame:
    """Build an equal-width confidence histogram per label, including empty bins."""
    bin_index = least(floor(col("confidence") * bins), lit(bins - 1)).cast("int")
    non_empty_bins = documents.groupBy("sentiment", bin_index.alias("bin")).count()
    all_bins = explode(sequence(lit(0), lit(bins - 1))).alias("bin")
    counts = (
        non_empty_bins.groupBy("sentiment")
        .agg(map_from_entries(collect_list(struct("bin", "count"))).alias("filled"))
        .select("sentiment", "filled", all_bins)
        .selectExpr(
            "sentiment", "bin", "coalesce(try_element_at(filled, bin), 0) AS docs"
        )
    )
    label_window = Window.partitionBy("sentiment")
    running_total = F.sum("docs").over(label_window.orderBy("bin"))
    return counts.withColumn(
        "cumulative_share", running_total / F.sum("docs").over(label_window)
    )


def top_confidence_examples(documents: DataFrame, k: int = 5) -> DataFrame:
    """Return the top ``k`` positive and top ``k`` negative messages per week and source.

    Messages are ranked by confidence. Text is joined afterwards to keep it out of the shuffle.
    """
    candidates = (
        latest_documents(documents.filter(isnotnull("id")))
        .filter("sentiment IN ('positive', 'negative') AND timestamp IS NOT NULL")
        .select(
            utc_week("timestamp").alias("week"),
            "source",
            "sentiment",
            "doc_no",
            "confidence",
        )
    )
    top_k = top_per_group(
        candidates, CUBE_DIMENSIONS, [desc("confidence"), "doc_no"], k
    )
    with_text = documents.select("doc_no", "id", "text").join(
        materialize(top_k, "best"), "doc_no"
    )
    return with_text.select(
        *CUBE_DIMENSIONS, "rank", "doc_no", "id", "text", "confidence"
    )


def measure_duplicate_bias(documents: DataFrame) -> DataFrame:
    """Compare each source's label distribution before and after deduplicating messages."""
    copy_counts = documents.groupBy("id", "source", "sentiment").agg(
        count("*").alias("copies"), F.max("doc_no").alias("last_doc_no")
    )
    id_window = Window.partitionBy("id")
    has_null_id = isnull("id")
    is_latest = col("last_doc_no") == F.max("last_doc_no").over(id_window)
    has_label_conflict = F.min("sentiment").over(id_window) != F.max("sentiment").over(
        id_window
    )
    flagged = copy_counts.withColumns(
        {
            "current": when(has_null_id, col("copies")).when(is_latest, 1).otherwise(0),
            "relabelled": ~has_null_id & is_latest & has_label_conflict,
        }
    )
    counts = flagged.groupBy("source", "sentiment").agg(
        F.sum("copies").alias("stored_docs"),
        F.sum("current").alias("current_docs"),
        count_if("relabelled").alias("relabelled"),
    )
    return counts.select(
        "source",
        "sentiment",
        "stored_docs",
        "current_docs",
        share_within("stored_docs", "source").alias("stored_share"),
        share_within("current_docs", "source").alias("current_share"),
        "relabelled",
    )
