"""Sentiment trends. Window functions run over daily or hourly aggregates, never raw documents."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    date_sub,
    explode,
    lag,
    lead,
    lit,
    sequence,
    try_divide,
)

from tonewatch.functions.fields import label_counts, tone
from tonewatch.functions.times import HOUR, period_number, period_start, utc_day

_HAS_SOURCE_AND_TIMESTAMP = "source IS NOT NULL AND timestamp IS NOT NULL"


def net_sentiment_trend(documents: DataFrame) -> DataFrame:
    """Compute daily and rolling seven-day net sentiment per platform, filling in missing days.

    Net sentiment is (positive - negative) / documents. Documents with scoring errors are excluded.
    """
    daily = (
        documents.filter(f"{_HAS_SOURCE_AND_TIMESTAMP} AND sentiment <> 'error'")
        .groupBy("source", utc_day("timestamp").alias("active_day"))
        .agg(count("*").alias("docs"), F.sum(tone(col("sentiment"))).alias("tone"))
    )
    next_active_day = lead("active_day").over(
        Window.partitionBy("source").orderBy("active_day")
    )
    gap_filled = (
        daily.withColumn(
            "covers_until", coalesce(date_sub(next_active_day, 1), "active_day")
        )
        .withColumn("day", explode(sequence("active_day", "covers_until")))
        .selectExpr(
            "source",
            "day",
            "IF(day = active_day, docs, 0) AS docs",
            "IF(day = active_day, tone, 0) AS tone",
        )
        .withColumn("net", try_divide("tone", "docs"))
    )
    daily_window = Window.partitionBy("source").orderBy("day")
    window_7d = daily_window.rowsBetween(-6, 0)
    return gap_filled.select(
        "source",
        "day",
        "docs",
        "net",
        F.sum("docs").over(window_7d).alias("docs_7d"),
        try_divide(F.sum("tone").over(window_7d), F.sum("docs").over(window_7d)).alias(
            "net_7d"
        ),
        (col("net") - lag("net").over(daily_window)).alias("change"),
    )


def detect_negative_spikes(
    documents: DataFrame,
    min_negative: int = 3,
    factor: float = 3,
    baseline_hours: int = 24,
) -> DataFrame:
    """Find hours when a platform's negative count exceeds ``factor`` times its trailing average."""
    hourly = (
        documents.filter(_HAS_SOURCE_AND_TIMESTAMP)
        .groupBy("source", period_start("timestamp", HOUR).alias("hour_start"))
        .agg(*label_counts("negative"), count("*").alias("docs"))
    )
    hourly_window = Window.partitionBy("source").orderBy(
        period_number("hour_start", HOUR)
    )
    trailing_sum = F.sum("negative").over(
        hourly_window.rangeBetween(-baseline_hours, -1)
    )
    recent = col("recent")
    negative = col("negative")
    return (
        hourly.withColumn("recent", coalesce(trailing_sum, lit(0)))
        .filter(
            (negative >= min_negative) & (negative * baseline_hours > recent * factor)
        )
        .withColumn("baseline", recent / baseline_hours)
        .drop("recent")
    )
