"""Group rows by key into bounded-size tiles for pairwise comparison, even with skewed keys.

A key with too many rows is hash-partitioned into blocks, and each pair of blocks forms a tile.
A task compares a tile's rows as arrays and returns a summary, so pairs are never expanded to rows.
"""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    coalesce,
    col,
    explode,
    greatest,
    isnull,
    least,
    lit,
    pmod,
    sequence,
    struct,
    when,
    xxhash64,
)


def self_tiles(df: DataFrame, key: str, block_rows: int) -> GroupedData:
    """Group rows into tiles of at most about ``2 * block_rows`` rows.

    Any two rows with the same key share at least one tile.
    """
    block_counts = df.groupBy(key).agg(ceil(F.count("*") / block_rows).alias("_blocks"))
    num_blocks = coalesce("_blocks", lit(1))
    block_id = pmod(xxhash64(*df.columns), num_blocks)
    return (
        df.join(block_counts.filter("_blocks > 2"), key, "left")
        .select(
            *df.columns,
            block_id.alias("_own"),
            explode(_index_sequence(num_blocks)).alias("_other"),
        )
        .select(
            *df.columns,
            least("_own", "_other").alias("_first"),
            greatest("_own", "_other").alias("_second"),
        )
        .groupBy(key, "_first", "_second")
    )


def pair_tiles(
    left: DataFrame, right: DataFrame, keys: Sequence[str], block_rows: int
) -> GroupedData:
    """Group rows into tiles of at most about ``block_rows`` rows per side; unpack with ``side``.

    A left and a right row with equal join keys share exactly one tile.
    """

    def pack_non_key_columns(df: DataFrame, name: str) -> DataFrame:
        return df.select(*keys, struct(*df.drop(*keys).columns).alias(name))

    def explode_block_ids(name: str) -> Column:
        assigned_block = array(pmod(xxhash64(name), col(f"{name}_blocks")))
        return explode(
            when(isnull(name), _index_sequence(col(f"{name}_blocks"))).otherwise(
                assigned_block
            )
        )

    combined = pack_non_key_columns(left, "left").unionByName(
        pack_non_key_columns(right, "right"), allowMissingColumns=True
    )
    block_counts = combined.groupBy(*keys).agg(
        *[
            ceil(F.count(name) / block_rows).alias(f"{name}_blocks")
            for name in ("left", "right")
        ]
    )
    return (
        combined.join(
            block_counts.filter("left_blocks > 0 AND right_blocks > 0"), list(keys)
        )
        .withColumn("_first", explode_block_ids("left"))
        .withColumn("_second", explode_block_ids("right"))
        .drop("left_blocks", "right_blocks")
        .groupBy(*keys, "_first", "_second")
    )


def side(tile: pa.Table, name: str) -> pa.RecordBatch:
    """Return the ``left`` or ``right`` rows of a tile produced by ``pair_tiles``."""
    return pa.RecordBatch.from_struct_array(tile[name].combine_chunks().drop_null())


def union_components(roots: np.ndarray, a: np.ndarray, b: np.ndarray) -> None:
    """Merge the components of ``a[i]`` and ``b[i]`` in place (union-find).

    ``roots`` maps each index to the smallest index in its component.
    """
    while True:
        a, b = roots[a], roots[b]
        roots_differ = a != b
        if not roots_differ.any():
            return
        a, b = a[roots_differ], b[roots_differ]
        np.minimum.at(roots, np.maximum(a, b), np.minimum(a, b))
        while (roots[roots] != roots).any():
            roots[:] = roots[roots]


def _index_sequence(count: Column) -> Column:
    return sequence(lit(0).cast("long"), count - 1)
