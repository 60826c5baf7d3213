"""Sketches and sampling with known error bounds and fixed memory per task."""

import math
from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    col,
    count,
    explode,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    isnotnull,
    least,
    lit,
    percentile_approx,
    unix_date,
    xxhash64,
)

from tonewatch.functions.fields import is_named_author
from tonewatch.functions.text import tokenize
from tonewatch.functions.times import utc_day
from tonewatch.operators.keywords import without_stop_words
from tonewatch.operators.relational import (
    join_on_keys,
    get_shuffle_partitions,
    top_per_group,
)
from tonewatch.workspace import materialize

# 2^14 registers give a standard error of 0.8% using at most 8 KiB per sketch.
HLL_LOG_REGISTERS = 14

CONFIDENCE_PERCENTILES = (5, 25, 50, 75, 95, 99)

# A percentile's rank error is at most 1 / QUANTILE_ACCURACY of the group size.
QUANTILE_ACCURACY = 2000


def daily_author_sketches(documents: DataFrame) -> DataFrame:
    """Build a mergeable HyperLogLog sketch of named authors per source, label and day."""
    valid_docs = documents.filter(
        isnotnull("timestamp") & is_named_author(col("user_id"))
    )
    # Hash the IDs first because the sketch ignores empty strings.
    author_sketch = hll_sketch_agg(xxhash64("user_id"), HLL_LOG_REGISTERS)
    return valid_docs.groupBy(
        "source", "sentiment", utc_day("timestamp").alias("day")
    ).agg(count("*").alias("docs"), author_sketch.alias("sketch"))


def daily_author_reach(sketches: DataFrame) -> DataFrame:
    """Estimate distinct authors per day and over a trailing 7-day window."""
    daily = sketches.groupBy("source", "sentiment", "day").agg(
        F.sum("docs").alias("docs"), hll_union_agg("sketch").alias("sketch")
    )
    window_7d = (
        Window.partitionBy("source", "sentiment")
        .orderBy(unix_date("day"))
        .rangeBetween(-6, 0)
    )
    return daily.withColumns(
        {
            "authors": hll_sketch_estimate("sketch"),
            "authors_7d": hll_sketch_estimate(hll_union_agg("sketch").over(window_7d)),
        }
    ).drop("sketch")


def author_reach_between(
    sketches: DataFrame, start_date: date, end_date: date
) -> DataFrame:
    """Estimate distinct authors per source and label over an inclusive date range."""
    return (
        sketches.filter(col("day").between(start_date, end_date))
        .groupBy("source", "sentiment")
        .agg(hll_sketch_estimate(hll_union_agg("sketch")).alias("authors"))
    )


def confidence_quantiles(
    documents: DataFrame, percentiles: Sequence[int] = CONFIDENCE_PERCENTILES
) -> DataFrame:
    """Compute approximate confidence percentiles per source and label."""
    fractions = [percentile / 100 for percentile in percentiles]
    groups = (
        _limit_sketch_partitions(documents)
        .groupBy("source", "sentiment")
        .agg(
            count("*").alias("docs"),
            percentile_approx("confidence", fractions, QUANTILE_ACCURACY).alias(
                "estimates"
            ),
        )
    )
    pairs = inline(arrays_zip(lit(list(percentiles)), "estimates"))
    estimates = groups.select("*", pairs.alias("percentile", "estimate"))
    return estimates.select("source", "sentiment", "percentile", "docs", "estimate")


def frequent_keywords(
    documents: DataFrame, stop_words: DataFrame, min_support: float = 0.002
) -> DataFrame:
    """Estimate counts for keywords that make up at least ``min_support`` of all occurrences.

    Each task keeps a Misra-Gries sketch, so the vocabulary is never shuffled. The frequency error
    is at most ``min_support / 8``, and no keyword below ``0.75 * min_support`` is returned.
    """
    tolerance = min_support / 8
    cutoff = min_support - tolerance
    # A sketch that tracks m items has an error of at most 3.5 / m of its input size.
    top_k_sql = (
        f"approx_top_k(keyword, {math.ceil(1 / cutoff)}, {math.ceil(3.5 / tolerance)})"
    )
    words = _limit_sketch_partitions(documents).select(
        explode(tokenize("text")).alias("keyword")
    )
    return (
        without_stop_words(words, stop_words)
        .agg(expr(top_k_sql).alias("top"), count("*").alias("total"))
        .select(inline("top").alias("keyword", "estimate"), "total")
        .filter(col("estimate") >= cutoff * col("total"))
    )


def stratified_sample(
    documents: DataFrame, strata: Sequence[str], size: int = 25, seed: int = 0
) -> DataFrame:
    """Sample ``size`` documents per stratum (all if it has fewer) and add a sampling ``weight``.

    Rows with the lowest seeded hash of ``doc_no`` are selected, so the sample is independent of row
    order and partitioning. As in Meng (2013), rows with too high a hash are dropped before sorting.
    """
    sizes = documents.groupBy(*strata).agg(count("*").alias("stratum_docs"))
    row_hash = xxhash64("doc_no", lit(seed))
    expected_rank = (row_hash / 2.0**64 + 0.5) * col("stratum_docs")
    # The probability that this filter cuts a stratum to fewer than ``size`` rows is below 1e-40.
    candidates = join_on_keys(
        documents, materialize(sizes, "strata"), strata, "inner"
    ).filter(expected_rank <= 2 * size + 400)
    sample = top_per_group(candidates, strata, [row_hash, "doc_no"], size).drop("rank")
    return sample.withColumn(
        "weight", col("stratum_docs") / least("stratum_docs", lit(size))
    )


def _limit_sketch_partitions(documents: DataFrame) -> DataFrame:
    """Cap the partition count to bound the number of partial sketches.

    One task merges all of a group's sketches, so their number must not grow with the data.
    """
    parallelism = documents.sparkSession.sparkContext.defaultParallelism
    return documents.coalesce(max(get_shuffle_partitions(documents), parallelism))
