"""Author activity, sentiment swings and influence in the mention graph."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    explode,
    isnotnull,
    lit,
    lower,
    unix_micros,
)

from tonewatch.functions.fields import DELETED_AUTHOR, is_named_author, label_counts
from tonewatch.functions.text import mentions
from tonewatch.functions.times import utc_day
from tonewatch.operators.graphs import page_rank
from tonewatch.operators.ingest import FORUM_SOURCE
from tonewatch.operators.ordered import balanced_slice_id, with_lag_lead
from tonewatch.operators.results import latest_documents
from tonewatch.workspace import materialize


def author_profiles(documents: DataFrame) -> DataFrame:
    """Aggregate activity and sentiment per author and source over deduplicated messages.

    A swing is a change over time from a negative message to a positive one, or vice versa.
    """
    has_polarity = col("sentiment").isin("positive", "negative") & isnotnull(
        "timestamp"
    )
    messages = (
        latest_documents(documents.drop("text", "confidence"))
        .filter(is_named_author(col("user_id")))
        .drop("id")
        .withColumn("takes_side", has_polarity)
    )
    timestamp_micros = coalesce(unix_micros("timestamp"), lit(0))
    with_previous = with_lag_lead(
        messages.withColumn("written", timestamp_micros),
        keys=["source", "user_id", "takes_side"],
        order=["written", "doc_no"],
        slices=balanced_slice_id(documents, timestamp_micros, tie_break=col("doc_no")),
        neighbours={"previous": ("sentiment", -1)},
    )
    is_swing = col("takes_side") & (col("sentiment") != col("previous"))
    return with_previous.groupBy("source", "user_id").agg(
        count("*").alias("messages"),
        *label_counts("positive", "negative"),
        F.min("timestamp").alias("first_at"),
        F.max("timestamp").alias("last_at"),
        count_distinct(utc_day("timestamp")).alias("active_days"),
        count_if(is_swing).alias("swings"),
    )


def mention_edges(documents: DataFrame) -> DataFrame:
    """Build forum mention edges from author (``src``) to mentioned user (``dst``).

    An edge is ``critical`` if any of its mentions occurs in a negative message.
    """
    return (
        documents.filter(
            (col("source") == FORUM_SOURCE) & (col("user_id") != DELETED_AUTHOR)
        )
        .withColumn("src", lower("user_id"))
        .withColumn("dst", explode(mentions("text")))
        .filter("src <> dst")
        .groupBy("src", "dst")
        .agg(bool_or(col("sentiment") == "negative").alias("critical"))
    )


def mention_influence(documents: DataFrame, iterations: int = 20) -> DataFrame:
    """Compute each forum user's PageRank, in-degree and critic count in the mention graph."""
    edges = materialize(mention_edges(documents), "mentions")
    in_degrees = edges.groupBy(col("dst").alias("handle")).agg(
        count("*").alias("mentioned_by"), count_if("critical").alias("critics")
    )
    ranks = page_rank(edges, iterations).selectExpr(
        "node AS handle", "rank AS influence"
    )
    return ranks.join(in_degrees, "handle", "left").fillna(
        0, ["mentioned_by", "critics"]
    )
