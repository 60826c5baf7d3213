"""Skew-resistant window operations that avoid sending all rows of a key to one task.

A standard window sorts each key's rows in a single task, which fails when one author or post
accounts for a third of a table. These operators range-partition rows into similarly sized slices,
process the slices in parallel, and pass only a few rows per slice to a window over the whole key.
"""

from collections.abc import Mapping, Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_contains,
    count,
    expr,
    get,
    isnotnull,
    lag,
    lead,
    lit,
    struct,
    when,
)

from tonewatch.functions.times import to_micros, micros_between
from tonewatch.operators.relational import get_shuffle_partitions
from tonewatch.workspace import materialize

SLICES_PER_PARTITION = 2
MAX_SLICES = 1024

# Above this value, distinct integers can round to the same double.
_MAX_EXACT_DOUBLE_INT = 2**53


def balanced_slice_id(
    df: DataFrame, sort_key: Column, tie_break: Column | None = None
) -> Column:
    """Build a slice id that splits rows evenly and is non-decreasing in the numeric ``sort_key``.

    Skewed sort key values are split further by ``tie_break``. Slice boundaries are estimated once,
    in a single pass over just those columns of ``df``. They affect only load balance, not results,
    so ``df`` can be a cheaper table with the same sort key values.
    """
    num_slices = min(SLICES_PER_PARTITION * get_shuffle_partitions(df), MAX_SLICES)
    sort_cols = [col.cast("double") for col in (sort_key, tie_break) if col is not None]
    sort_values = df.select(
        *[col.alias(f"axis_{i}") for i, col in enumerate(sort_cols)]
    )
    probabilities = [i / num_slices for i in range(1, num_slices)]
    quantiles = sort_values.approxQuantile(
        sort_values.columns, probabilities, 0.25 / num_slices
    )
    boundaries = [sorted(set(col_quantiles)) for col_quantiles in quantiles]

    slice_id = _count_boundaries_below(boundaries[0], sort_cols[0])
    if tie_break is None:
        return slice_id
    # Rows exactly on a boundary sort last in their slice, and a skewed value is always a boundary.
    on_boundary = array_contains(_double_array_literal(boundaries[0]), sort_cols[0]) & (
        F.abs(sort_cols[0]) < _MAX_EXACT_DOUBLE_INT
    )
    return struct(
        slice_id.alias("main"),
        when(on_boundary, _count_boundaries_below(boundaries[1], sort_cols[1])).alias(
            "tied"
        ),
    )


def split_into_ranges(
    df: DataFrame, order: Column | str, num_ranges: int
) -> list[DataFrame]:
    """Split all rows into ``num_ranges`` equal-width ranges of an integer column."""
    sort_key = F.col(order) if isinstance(order, str) else order
    min_key, max_key = df.agg(F.min(sort_key), F.max(sort_key)).first()
    if min_key is None:
        return [df] + [df.limit(0)] * (num_ranges - 1)
    boundaries = [
        min_key + (max_key - min_key) * i // num_ranges
        for i in range(1, num_ranges + 1)
    ]
    ranges = [df.filter(sort_key.isNull() | (sort_key <= boundaries[0]))]
    return ranges + [
        df.filter((sort_key > lo) & (sort_key <= hi))
        for lo, hi in zip(boundaries, boundaries[1:])
    ]


def with_lag_lead(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    slices: Column,
    neighbours: Mapping[str, tuple[str, int]],
) -> DataFrame:
    """Add columns equivalent to ``lag`` and ``lead`` over a window partitioned by ``keys``.

    ``neighbours`` maps each new column to a source column and an offset: -1 is the previous row
    and 1 the next. ``order`` must be unique within a key, and ``slices`` non-decreasing in it.
    """
    max_offset = max(abs(offset) for _, offset in neighbours.values())
    slice_window = Window.partitionBy(*keys, "_slice").orderBy(*order)

    def is_near_boundary(num_rows: int) -> Column:
        before = lag(lit(1), num_rows)
        after = lead(lit(1), num_rows)
        return before.over(slice_window).isNull() | after.over(slice_window).isNull()

    lookups = {
        name: lead(column, offset) for name, (column, offset) in neighbours.items()
    }
    is_boundary = is_near_boundary(max_offset)
    sliced = df.withColumn("_slice", slices).withColumns(
        {
            **{
                name: when(~is_boundary, lookup.over(slice_window))
                for name, lookup in lookups.items()
            },
            "_outer": is_boundary,
            "_deep": ~is_near_boundary(2 * max_offset),
        }
    )
    # Boundary rows may have neighbours in another slice, so they share one window partition per key
    # with the rows within max_offset of them. Interior rows remain partitioned by slice.
    boundary_window = Window.partitionBy(
        *keys, when(F.col("_deep"), F.col("_slice"))
    ).orderBy(*order)
    resolved_columns = {
        name: when(F.col("_outer"), lookup.over(boundary_window)).otherwise(F.col(name))
        for name, lookup in lookups.items()
    }
    return sliced.withColumns(resolved_columns).drop("_slice", "_outer", "_deep")


def with_running_sum(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    slices: Column,
    amount: Column,
) -> DataFrame:
    """Add the cumulative sum (``running``) and overall sum (``total``) of ``amount`` per key.

    ``order`` must be unique within a key. The input is read twice, so materialize it first.
    """
    sliced = df.withColumns(
        {"_part": struct(*keys, slices.alias("_slice")), "_amount": amount}
    )
    key_window = Window.partitionBy(*[f"_part.{key}" for key in keys])
    cumulative_sum = F.sum("_sum").over(key_window.orderBy("_part._slice"))
    offsets = (
        sliced.groupBy("_part")
        .agg(F.sum("_amount").alias("_sum"))
        .select(
            "_part",
            (cumulative_sum - F.col("_sum")).alias("_before"),
            F.sum("_sum").over(key_window).alias("total"),
        )
    )
    slice_running_sum = F.sum("_amount").over(
        Window.partitionBy("_part").orderBy(*order)
    )
    return (
        sliced.withColumn("running", slice_running_sum)
        .join(offsets, "_part")
        .withColumn("running", F.col("running") + F.col("_before"))
        .drop("_part", "_amount", "_before")
    )


def value_distribution(df: DataFrame, keys: Sequence[str], value_col: str) -> DataFrame:
    """Build each key's cumulative frequency distribution, for use with ``value_at_rank``.

    ``copies`` is the count of each distinct value. Nulls are counted but excluded from ranking.
    """
    counts = materialize(
        df.groupBy(*keys, value_col).agg(count("*").alias("copies")), "values"
    )
    non_null_count = when(isnotnull(value_col), F.col("copies")).otherwise(0)
    return with_running_sum(
        counts,
        keys,
        [value_col],
        balanced_slice_id(counts, F.col(value_col)),
        non_null_count,
    )


def value_at_rank(value_col: str, rank: Column) -> Column:
    """Build an aggregate that selects the value at a 1-based ``rank`` of a ``value_distribution``.

    ``rank`` may reference ``total``, the key's number of non-null values.
    """
    return F.min(when(F.col("running") >= rank, F.col(value_col)))


def sessionize_spans(
    spans: DataFrame, keys: Sequence[str], start: str, end: str, gap: timedelta
) -> DataFrame:
    """Add a session id, ``burst``, shared by a key's consecutive spans at most ``gap`` apart.

    Pre-aggregate events to one span per period of length ``gap``. No session can end within such
    a period, and the row count per key is then bounded by the time range instead of event volume.
    """
    window = Window.partitionBy(*keys).orderBy(start, end)
    max_previous_end = F.max(end).over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    is_new_session = when(
        micros_between(max_previous_end, start) <= to_micros(gap), 0
    ).otherwise(1)
    running_window = window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return spans.withColumn("burst", is_new_session).withColumn(
        "burst", F.sum("burst").over(running_window)
    )


def _count_boundaries_below(boundaries: list[float], value: Column) -> Column:
    """Count the sorted boundaries below ``value`` using binary search. Return 0 for null."""
    boundary_array = _double_array_literal(boundaries)

    def advance(acc: Column, step: Column) -> Column:
        return when(get(boundary_array, acc + step - 1) < value, acc + step).otherwise(
            acc
        )

    steps = ", ".join(
        str(1 << power) for power in range(len(boundaries).bit_length(), -1, -1)
    )
    return aggregate(expr(f"array({steps})"), lit(0), advance)


def _double_array_literal(values: list[float]) -> Column:
    return expr(
        f"CAST(array({', '.join(f'{value!r}D' for value in values)}) AS array<double>)"
    )
