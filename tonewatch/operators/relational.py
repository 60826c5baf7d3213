"""Relational DataFrame helpers that are safe to use on skewed keys."""

import operator
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    col,
    count,
    desc,
    inline,
    struct,
    try_divide,
)

Columns = Sequence[Column | str]

# About 50 MB for a table with two or three numeric columns.
MAX_BROADCAST_ROWS = 1_000_000


def get_shuffle_partitions(df: DataFrame) -> int:
    """Return the session's shuffle partition count, a proxy for cluster size."""
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def with_computed(df: DataFrame, **columns: Column) -> DataFrame:
    """Add expensive columns, ensuring that each is evaluated only once per row.

    The optimizer inlines a projected expression into every filter that uses it, which would parse
    or tokenize a text several times. A generator acts as an optimization barrier, so the columns
    are produced by a single-row generator.
    """
    values = struct(*[column.alias(name) for name, column in columns.items()])
    return df.select("*", inline(array(values)))


def top_per_group(df: DataFrame, keys: Columns, order: Columns, k: int) -> DataFrame:
    """Return the top ``k`` rows of each group, with a 1-based ``rank``.

    Spark applies the limit on both sides of the shuffle (``WindowGroupLimit``, by default for
    ``k`` up to 1000), so each task shuffles at most ``k`` rows per group regardless of group size.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order))
    return df.withColumn("rank", row_number).filter(col("rank") <= k)


def latest_per_key(
    df: DataFrame, keys: Columns, version_cols: Sequence[str]
) -> DataFrame:
    """Deduplicate by key, keeping the row that sorts highest by ``version_cols``."""
    row_number = F.row_number().over(
        Window.partitionBy(*keys).orderBy(*map(desc, version_cols))
    )
    return df.withColumn("_place", row_number).filter(col("_place") == 1).drop("_place")


def share_within(count_col: str, *keys: str) -> Column:
    """Divide ``count_col`` by its total over ``keys``. Intended for pre-aggregated rows."""
    return try_divide(count_col, F.sum(count_col).over(Window.partitionBy(*keys)))


def row_count(df: DataFrame) -> Column:
    """Return the row count of ``df`` as a scalar subquery."""
    return df.agg(count("*")).scalar()


def join_on_keys(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str
) -> DataFrame:
    """Perform a null-safe inner, left, semi or anti join on shared key columns."""
    right_keys = {key: f"_right_{key}" for key in keys}
    conditions = [
        col(key).eqNullSafe(col(right_key)) for key, right_key in right_keys.items()
    ]
    joined = left.join(
        right.withColumnsRenamed(right_keys), reduce(operator.and_, conditions), how
    )
    return joined.drop(*right_keys.values())


def union_all(*dfs: DataFrame) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )


def broadcast_if_small(df: DataFrame, num_rows: int) -> DataFrame:
    """Add a broadcast hint if ``num_rows`` is within the limit. Assumes a few numeric columns."""
    return broadcast(df) if num_rows <= MAX_BROADCAST_ROWS else df


def collect_if_small(df: DataFrame, limit: int) -> list[Row] | None:
    """Collect a lookup table to the driver, or return None if it has more than ``limit`` rows."""
    rows = df.limit(limit + 1).collect()
    return rows if len(rows) <= limit else None


def to_sql_literals(values: Sequence[str]) -> str:
    """Format the values as a comma-separated list of SQL literals.

    Parsing one ``IN`` list is much faster than building a literal column per value, and Spark
    converts it to a hash set. Hex literals need no escaping, regardless of parser settings.
    """
    return ", ".join(
        f"'{value}'" if value.isalnum() else f"string(X'{value.encode().hex()}')"
        for value in values
    )
