"""Near-duplicate detection with SimHash, using pivot distance tables to find candidate pairs.

By the triangle inequality, the Hamming distance between two fingerprints is at least the difference
of their distances to any reference fingerprint (a pivot). Each fingerprint therefore gets a vector
of distances to many pivots, and a pair is pruned if any coordinate differs by more than the maximum
distance. The remaining candidates are verified.

Blocking avoids enumerating all pairs. If the bits are split into ``max_distance + 1`` bands,
matching fingerprints are identical on at least one band, and so are their pivot distances on that
band. Those coordinates form a blocking key (a cell), and only rows in the same cell are compared.
"""

import math
import re
from collections.abc import Iterator
from functools import partial
from itertools import pairwise, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    bit_count,
    coalesce,
    col,
    explode,
    expr,
    isnull,
    lit,
    struct,
    xxhash64,
)

from tonewatch.llm.columns import (
    document_key,
    key_documents,
    deduplicate_by_key,
    make_arrow_udf,
)
from tonewatch.llm.tiles import union_components, self_tiles
from tonewatch.operators.graphs import connected_components
from tonewatch.workspace import materialize

_SEED = 42
_WINDOW_BYTES = 1 << 18
_WHITESPACE = re.compile(rb"\s")

_PIVOTS = np.random.default_rng(_SEED).integers(0, 2**64, 40, dtype=np.uint64)
_CELL_PIVOTS = _PIVOTS[:16]
_TABLE_PIVOTS = _PIVOTS[16:]
_DENSE_COORDINATES = 6
_STRIP_ROWS = 128


def fingerprint(text: bytes | None, shingle_words: int = 3) -> int:
    """Return the SimHash of a UTF-8 text as a signed 64-bit integer, or 0 if it has no words.

    ASCII letters are lowercased, words are split on ASCII whitespace, and a text shorter than a
    shingle counts as one. A bit is set if it is set in over half of the shingles' XXH64 hashes.
    """
    bit_counts = np.zeros(64, np.int64)
    num_shingles = 0
    for hashes in _shingle_hashes(text or b"", shingle_words):
        bit_counts += (
            np.unpackbits(hashes.view(np.uint8))
            .reshape(-1, 64)
            .sum(axis=0, dtype=np.int32)
        )
        num_shingles += len(hashes)
    return int(np.packbits(2 * bit_counts > num_shingles).view("<i8")[0])


def near_duplicate_groups(
    docs: DataFrame,
    shingle_words: int = 3,
    max_distance: int = 2,
    cell_rows: int = 4096,
) -> DataFrame:
    """Return each row's ``doc_id``, ``fingerprint`` (long) and ``component_id``.

    ``component_id`` is the smallest id in the row's connected component, where edges connect
    fingerprints that differ in at most ``max_distance`` bits.

    Null and empty texts have fingerprint 0 and are matched like any other. Duplicate rows are
    preserved, rows that share an id are evaluated separately, and null ids sort last. Very long
    texts are hashed in full, one window at a time. Other columns are ignored regardless of name,
    and empty input produces empty output. ``cell_rows`` affects only how work is partitioned.
    """
    grouped = _assign_duplicate_groups(docs, shingle_words, max_distance, cell_rows)
    return grouped.select(
        "key.doc_id", "fingerprint", col("first.doc_id").alias("component_id")
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = 3,
    max_distance: int = 2,
    cell_rows: int = 4096,
) -> DataFrame:
    """Return the row with the smallest id in each of the ``near_duplicate_groups``, unchanged."""
    representatives = _assign_duplicate_groups(
        docs, shingle_words, max_distance, cell_rows
    ).filter("key = first")
    # Spark would push a semi join below ``deduplicate_by_key`` and shuffle the texts twice.
    return (
        deduplicate_by_key(key_documents(docs))
        .join(representatives.select("key").distinct(), "key")
        .select("row.*")
    )


def link_fingerprints(
    fingerprints: DataFrame, max_distance: int, cell_rows: int
) -> DataFrame:
    """Return edges ``(a, b)`` between the distinct ``fingerprint`` values.

    They produce the same connected components as the set of all pairs within ``max_distance``.
    The input is read several times, so materialize it first.
    """
    cells = _assign_cells(fingerprints, max_distance, cell_rows)

    def find_tile_edges(tile: pa.Table) -> pa.Table:
        a, b = _spanning_edges(
            tile["fingerprint"].to_numpy().view(np.uint64), max_distance
        )
        return pa.table({"a": a.view(np.int64), "b": b.view(np.int64)})

    return (
        self_tiles(cells, "cell", cell_rows)
        .applyInArrow(find_tile_edges, "a long, b long")
        .distinct()
    )


def _assign_duplicate_groups(
    docs: DataFrame, shingle_words: int, max_distance: int, cell_rows: int
) -> DataFrame:
    """Return each row's ``key`` and ``fingerprint``, with its group's smallest key as ``first``."""
    hash_text = partial(fingerprint, shingle_words=shingle_words)
    simhash_udf = make_arrow_udf(docs.sparkSession, hash_text, "long")
    text = col("text").cast("string").cast("binary")
    doc_fingerprints = materialize(
        docs.select(
            document_key().alias("key"), simhash_udf(text).alias("fingerprint")
        ),
        "fingerprints",
    )
    min_key = F.min(struct(isnull("key.doc_id"), "key"))["key"]
    distinct_fingerprints = materialize(
        doc_fingerprints.groupBy("fingerprint").agg(min_key.alias("key")),
        "fingerprints",
    )
    edges = link_fingerprints(
        distinct_fingerprints.select("fingerprint"), max_distance, cell_rows
    )

    joined = distinct_fingerprints.join(
        connected_components(edges), expr("fingerprint = node"), "left"
    )
    components = joined.select(
        "fingerprint", "key", coalesce("component", "fingerprint").alias("component")
    )
    representatives = components.groupBy("component").agg(min_key.alias("first"))
    return doc_fingerprints.join(
        components.drop("key").join(representatives, "component"), "fingerprint"
    )


def _shingle_hashes(text: bytes, size: int) -> Iterator[np.ndarray]:
    start, words, has_full_shingle = 0, [], False
    while start < len(text):
        separator = _WHITESPACE.search(text, start + _WINDOW_BYTES)
        end = separator.end() if separator else len(text)
        words = words[max(len(words) - size + 1, 0) :] + text[start:end].lower().split()
        if len(words) >= size:
            shingles = map(b" ".join, zip(*[words[shift:] for shift in range(size)]))
            yield np.fromiter(
                map(xxhash.xxh64_intdigest, shingles, repeat(_SEED)), "<u8"
            )
            has_full_shingle = True
        start = end
    if words and not has_full_shingle:
        yield np.array([xxhash.xxh64_intdigest(b" ".join(words), _SEED)], "<u8")


def _assign_cells(
    fingerprints: DataFrame, max_distance: int, cell_rows: int
) -> DataFrame:
    """Assign each fingerprint one ``cell`` per band of bits; near duplicates share at least one."""
    num_bands = max_distance + 1
    # Estimate the probability that two random fingerprints are equidistant from a pivot, then use
    # enough pivots to reduce a typical cell to ``cell_rows`` rows.
    collision_prob = min(1 / math.sqrt(math.pi * 64 / num_bands), 0.5)
    num_pivots = math.ceil(
        math.log(cell_rows / max(fingerprints.count(), cell_rows), collision_prob)
    )

    cells = []
    for low, high in pairwise(64 * band // num_bands for band in range(num_bands + 1)):
        mask = np.uint64((1 << high) - (1 << low)).view(np.int64)
        distances = [
            bit_count(col("fingerprint").bitwiseXOR(pivot).bitwiseAND(int(mask)))
            for pivot in _CELL_PIVOTS[:num_pivots].view(np.int64).tolist()
        ]
        cells.append(xxhash64(lit(low), *distances))
    return fingerprints.withColumn("cell", explode(array_distinct(array(*cells))))


def _spanning_edges(
    values: np.ndarray, max_distance: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return edges from the smallest fingerprint of each component in a tile to all the others."""
    values = np.sort(values)
    pivot_distances = np.bitwise_count(_TABLE_PIVOTS[:, None] ^ values).astype(np.int8)
    roots = np.arange(len(values))
    for start in range(0, len(values), _STRIP_ROWS):
        strip = pivot_distances[:, start : start + _STRIP_ROWS]
        remaining = pivot_distances[:, start:]
        lower_bounds = np.zeros((strip.shape[1], remaining.shape[1]), np.int8)
        for strip_distances, remaining_distances in zip(
            strip[:_DENSE_COORDINATES], remaining
        ):
            np.maximum(
                lower_bounds,
                np.abs(strip_distances[:, None] - remaining_distances),
                out=lower_bounds,
            )
        a, b = np.divmod(
            np.flatnonzero(lower_bounds <= max_distance), remaining.shape[1]
        )
        a, b = a[a < b] + start, b[a < b] + start
        is_candidate = (
            np.abs(pivot_distances[:, a] - pivot_distances[:, b]).max(axis=0, initial=0)
            <= max_distance
        )
        a, b = a[is_candidate], b[is_candidate]
        is_match = np.bitwise_count(values[a] ^ values[b]) <= max_distance
        union_components(roots, a[is_match], b[is_match])
    is_non_root = roots != np.arange(len(values))
    return values[roots[is_non_root]], values[is_non_root]
