"""Message log reports: data quality, arrival lag, JSON key profiling and engagement."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    col,
    count,
    count_if,
    expr,
    isnotnull,
    isnull,
    length,
    map_keys,
    posexplode_outer,
    reverse,
    size,
    try_divide,
    when,
)

from tonewatch.functions.json_values import json_type, parse_tagged_entries, untag
from tonewatch.functions.text import is_blank
from tonewatch.functions.times import (
    DAY,
    HOUR,
    MICROS_PER_SECOND,
    to_micros,
    micros_between,
    utc_day,
)
from tonewatch.operators.messages import decode_messages, decode_platform_messages
from tonewatch.operators.ordered import value_at_rank, value_distribution
from tonewatch.operators.relational import join_on_keys, latest_per_key, with_computed
from tonewatch.operators.results import parse_messages
from tonewatch.schemas import MESSAGE_FIELDS
from tonewatch.scoring.verdict import MODEL_WINDOW_CHARS, Scorer, score_sentiment
from tonewatch.workspace import materialize

# Source values that producers are known to send.
KNOWN_SOURCES = ("reddit", "twitter", "reviews", "feedback")

LAG_PERCENTILES = (50, 95, 99)


def quality_report(records: DataFrame) -> DataFrame:
    """Count data quality issues per arrival day. The scoring job silently stores most as neutral.

    The log is decoded once. Records are pre-aggregated to one row per day and id, which is enough
    to find the day on which each id first arrived.
    """
    quality_checks = {
        "no_id": isnull("id"),
        "blank_text": is_blank("text"),
        "no_timestamp": isnull("raw_timestamp"),
        "invalid_timestamp": col("rejected"),
        "long_text": length("text") > MODEL_WINDOW_CHARS,
        "unknown_source": isnull("source") | ~col("source").isin(*KNOWN_SOURCES),
    }
    well_formed = ~col("malformed")
    daily_id_counts = (
        parse_messages(records, ("id", "text", "source", "timestamp"))
        .groupBy(utc_day("arrived_at").alias("arrival_day"), "id")
        .agg(
            F.min("seq").alias("first_seq"),
            count("*").alias("records"),
            count_if("malformed").alias("malformed"),
            *[
                count_if(well_formed & failed).alias(name)
                for name, failed in quality_checks.items()
            ],
        )
    )
    is_first_day = col("first_seq") == F.min("first_seq").over(Window.partitionBy("id"))
    duplicate_count = when(isnull("id"), 0).otherwise(
        col("records") - is_first_day.cast("int")
    )
    count_columns = ["records", "malformed", *quality_checks, "repeated_id"]
    return (
        daily_id_counts.withColumn("repeated_id", duplicate_count)
        .groupBy("arrival_day")
        .agg(*[F.sum(name).alias(name) for name in count_columns])
    )


def arrival_lag(records: DataFrame) -> DataFrame:
    """Summarize event-to-arrival lag per source, with exact percentiles in seconds."""
    lags = (
        parse_messages(records, ("source", "timestamp"))
        .filter(isnotnull("timestamp"))
        .select("source", micros_between("timestamp", "arrived_at").alias("lag"))
    )
    lag = col("lag")
    percentiles = [
        (
            value_at_rank("lag", expr(f"({p} * total + 99) div 100"))
            / MICROS_PER_SECOND
        ).alias(f"p{p}")
        for p in LAG_PERCENTILES
    ]
    return (
        value_distribution(lags, ["source"], "lag")
        .groupBy("source")
        .agg(
            F.sum("copies").alias("records"),
            _sum_copies_where(lag < 0).alias("ahead"),
            _sum_copies_where(lag > to_micros(HOUR)).alias("over_hour"),
            _sum_copies_where(lag > to_micros(DAY)).alias("over_day"),
            *percentiles,
        )
    )


def profile_json_keys(records: DataFrame) -> DataFrame:
    """Profile the frequency of top-level JSON keys and their value types per source.

    A duplicate key within an object is counted once, with the type of its last value.
    """
    objects = decode_messages(records, ["source"]).filter(~col("malformed"))
    entries = (
        with_computed(
            objects, entries=parse_tagged_entries(col("value").cast("string"))
        )
        .select(
            "source", "entries", reverse(map_keys("entries")).alias("keys_backwards")
        )
        .select("*", posexplode_outer("entries").alias("at", "key", "entry"))
    )
    is_last = array_position("keys_backwards", col("key")) == size("entries") - col(
        "at"
    )
    counts = materialize(
        entries.groupBy(
            "source",
            untag("key").alias("json_key"),
            json_type("entry").alias("json_type"),
        ).agg(
            count_if(is_last).alias("records"),
            count_if(isnull("at") | (col("at") == 0)).alias("objects"),
        ),
        "keys",
    )
    totals = counts.groupBy("source").agg(F.sum("objects").alias("objects"))
    return (
        join_on_keys(
            counts.filter("records > 0").drop("objects"), totals, ["source"], "inner"
        )
        .withColumn("share", col("records") / col("objects"))
        .withColumn("in_schema", col("json_key").isin(*MESSAGE_FIELDS))
        .drop("objects")
    )


def engagement_by_sentiment(records: DataFrame, scorer: Scorer) -> DataFrame:
    """Aggregate each message's latest votes or likes by source and label, with exact medians."""
    messages = (
        decode_platform_messages(records)
        .filter(isnotnull("id"))
        .selectExpr(
            "seq", "id", "text", "source", "coalesce(score, like_count) AS engagement"
        )
    )
    scored = score_sentiment(latest_per_key(messages, ["id"], ["seq"]), scorer)
    lower_median = value_at_rank("engagement", expr("(total + 1) div 2")).cast("double")
    upper_median = value_at_rank("engagement", expr("total div 2 + 1")).cast("double")
    engagement_sum = F.sum(col("engagement").cast("double") * col("copies"))
    return (
        value_distribution(scored, ["source", "sentiment"], "engagement")
        .groupBy("source", "sentiment")
        .agg(
            F.sum("copies").alias("messages"),
            F.max("total").alias("measured"),
            try_divide(engagement_sum, F.max("total")).alias("mean_engagement"),
            ((lower_median + upper_median) / 2).alias("median_engagement"),
            F.max("engagement").alias("max_engagement"),
        )
    )


def _sum_copies_where(condition: Column) -> Column:
    return F.sum(when(condition, col("copies")).otherwise(0))
