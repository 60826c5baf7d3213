"""Exact nearest neighbours of binary codes by multi-index hashing (Norouzi et al., 2012).

A code is split into ``m`` segments, each with a hash table. Two codes that differ in fewer than
``m * (r + 1)`` bits differ in at most ``r`` bits of some segment. Round ``r`` therefore probes the
keys at distance ``r`` from a query's segments and verifies the candidates. A query is complete when
its k-th best distance is below that bound. The tables are partitioned by key prefix, and a query is
routed only to the partitions within its search radius.
"""

import math
from collections.abc import Iterator
from itertools import count, pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    call_function,
    ceil,
    coalesce,
    col,
    dense_rank,
    explode,
    expr,
    get,
    greatest,
    isnan,
    lit,
    sequence,
    transform,
    when,
)

from tonewatch.llm.tiles import pair_tiles, side
from tonewatch.operators.relational import top_per_group, union_all
from tonewatch.workspace import materialize

_MAX_TABLE_BITS = 18
_PROBE_BATCH_SIZE = 1 << 18
_MATCH_SCHEMA = "code array<long>, id long, distance int"


def sign_code(vector: Column) -> Column:
    """Pack a vector into longs, one bit per component, set if positive. Null input returns null."""

    def pack_word(word_index: Column) -> Column:
        components = F.slice(vector, word_index * 64 + 1, 64)
        is_positive = transform(components, lambda x: (x > 0) & ~isnan(x))
        bits = transform(
            is_positive,
            lambda is_set, bit: call_function("shiftleft", is_set.cast("long"), bit),
        )
        return aggregate(array_compact(bits), lit(0).cast("long"), Column.bitwiseOR)

    last_word_index = greatest(ceil(F.size(vector) / 64) - 1, lit(0)).cast("int")
    return when(
        vector.isNotNull(), transform(sequence(lit(0), last_word_index), pack_word)
    )


def find_nearest_codes(
    queries: DataFrame, codes: DataFrame, k: int = 10, block_rows: int = 8192
) -> DataFrame:
    """Return the ``k`` nearest ``codes`` to each query by Hamming distance.

    Both inputs have an ``id`` (long) and a ``code`` (array of longs). The result has ``query_id``,
    a one-based ``rank``, ``neighbour_id`` and ``distance``. Ties go to the smaller id, and a query
    present in ``codes`` matches itself. Rows with a null id or code are dropped, missing and null
    words of a code are treated as 0, and rows are deduplicated. With fewer than ``k`` codes, all
    are returned; with none, the result is empty. Other columns are ignored. ``block_rows`` affects
    only partitioning.
    """
    queries, codes = (
        df.select(col("id").cast("long"), col("code").cast("array<long>")).dropna()
        for df in (queries, codes)
    )
    queries, codes = materialize(queries, "queries"), materialize(codes, "codes")
    num_words = queries.union(codes).agg(F.max(F.size("code"))).first()[0] or 1
    padded_code = array(*[coalesce(get("code", i), lit(0)) for i in range(num_words)])
    queries, codes = (
        df.withColumn("code", padded_code).distinct() for df in (queries, codes)
    )

    # Among rows with the same code, only the k smallest ids can appear in any result.
    entries = materialize(
        top_per_group(codes, ["code"], ["id"], k).drop("rank"), "index"
    )
    num_entries = entries.count()
    segments = _plan_segments(num_words, num_entries, block_rows)
    index = _expand_probes(entries, segments, radius=0)

    # Seed each query with a sentinel beyond the maximum distance. Its k-th match evicts it.
    sentinel = lit(64 * num_words + 1).alias("distance")
    pending = queries.select(
        "code", lit(None).cast("long").alias("id"), sentinel
    ).distinct()
    pending = pending.withColumn("bound", col("distance"))
    finished = []
    for radius in count():
        probes = _expand_probes(
            pending.select("code", "bound").distinct(), segments, radius
        )
        new_matches = pair_tiles(
            probes, index, ["segment", "prefix"], block_rows
        ).applyInArrow(lambda tile: _search_tile(tile, k), _MATCH_SCHEMA)
        top_k = materialize(
            _top_k_matches(
                pending.drop("bound").unionByName(new_matches), min(k, num_entries)
            ),
            "nearest",
        )
        is_complete = col("bound") < len(segments) * (radius + 1)
        finished.append(top_k.filter(is_complete))
        pending = top_k.filter(~is_complete).drop("rank")
        if pending.isEmpty():
            break
    matches = union_all(*finished).withColumnRenamed("id", "neighbour_id")
    return queries.join(matches, "code").select(
        col("id").alias("query_id"), "rank", "neighbour_id", "distance"
    )


def _plan_segments(
    num_words: int, size: int, block_rows: int
) -> list[tuple[int, int, int, int]]:
    """Return each segment's word index, bit offset, table key width and partition prefix width.

    Segments are about ``log2(size)`` bits wide, giving roughly one entry per key.
    """
    segments_per_word = min(max(round(64 / math.log2(max(size, 2))), 2), 8)
    prefix_bits = max(math.ceil(math.log2(max(size, 1) / block_rows)), 0)
    segments = []
    for word_index in range(num_words):
        for low, high in pairwise(
            64 * i // segments_per_word for i in range(segments_per_word + 1)
        ):
            table_bits = min(max(high - low - prefix_bits, 0), _MAX_TABLE_BITS)
            segments.append((word_index, low, table_bits, high - low - table_bits))
    return segments


def _expand_probes(df: DataFrame, segments: list[tuple], radius: int) -> DataFrame:
    """Replicate each row for every ``segment`` and ``prefix`` within ``radius`` of its code.

    ``key`` holds the segment's other bits. ``flips`` is the radius minus the flipped prefix bits.
    """

    def extract_bits(word_index: int, low: int, width: int) -> str:
        return f"shiftrightunsigned(code[{word_index}], {low}) & {(1 << width) - 1}L"

    segment_structs = ", ".join(
        f"""named_struct('segment', {segment_id}, 'table_bits', {table_bits},
            'prefix_bits', {prefix_bits}, 'key', {extract_bits(word_index, low, table_bits)},
            'own', {extract_bits(word_index, low + table_bits, prefix_bits)})"""
        for segment_id, (word_index, low, table_bits, prefix_bits) in enumerate(
            segments
        )
    )
    probes = df.selectExpr("*", f"inline(array({segment_structs}))", "0L AS mask")

    # Each step keeps a mask unchanged or sets one more bit above its highest set bit, which
    # enumerates every mask of up to ``radius`` bits exactly once.
    for step in range(min(radius, max(prefix_bits for *_, prefix_bits in segments))):
        single_bits = "transform(sequence(0, prefix_bits), bit -> shiftleft(1L, bit))"
        higher_bits = f"filter({single_bits}, bit -> bit > mask AND bit < shiftleft(1L, prefix_bits))"
        extended_masks = f"transform({higher_bits}, bit -> mask | bit)"
        masks = f"if(bit_count(mask) = {step}, array_prepend({extended_masks}, mask), array(mask))"
        probes = probes.withColumn("mask", explode(expr(masks)))
    return probes.selectExpr(
        *df.columns,
        "segment",
        "own ^ mask AS prefix",
        "table_bits",
        "CAST(key AS int) AS key",
        f"{radius} - bit_count(mask) AS flips",
    ).filter("flips <= table_bits")


def _top_k_matches(matches: DataFrame, k: int) -> DataFrame:
    """Return the top ``k`` distinct matches per query code, with the max distance as ``bound``."""
    window = Window.partitionBy("code")
    ranked = matches.withColumn(
        "rank", dense_rank().over(window.orderBy("distance", "id"))
    )
    top_k = ranked.filter(col("rank") <= k).distinct()
    return top_k.withColumn("bound", F.max("distance").over(window))


def _search_tile(tile: pa.Table, k: int) -> pa.Table:
    """Probe one hash table partition and return the top ``k`` matches for each query."""
    probes = side(tile, "left")
    entries = side(tile, "right")
    results = [np.empty((3, 0), np.int64)]
    if len(probes) and len(entries):
        entries = entries.sort_by("key")
        ids = entries["id"].to_numpy()
        bounds = probes["bound"].to_numpy()
        query_codes = _words(probes["code"])
        entry_codes = _words(entries["code"])
        for query_idx, entry_idx in _find_candidates(probes, entries):
            distance = np.bitwise_count(
                query_codes[query_idx] ^ entry_codes[entry_idx]
            ).sum(axis=1, dtype=np.int64)
            in_bound = distance <= bounds[query_idx]
            matches = np.stack(
                [ids[entry_idx[in_bound]], distance[in_bound], query_idx[in_bound]]
            )
            matches = matches[:, np.lexsort(matches)]
            rank = np.arange(matches.shape[1]) - np.searchsorted(matches[2], matches[2])
            results.append(matches[:, rank < k])
    neighbour_ids, distance, query_idx = np.concatenate(results, axis=1)
    code = probes["code"].take(query_idx).cast(pa.list_(pa.int64()))
    return pa.table(
        {"code": code, "id": neighbour_ids, "distance": distance.astype(np.int32)}
    )


def _find_candidates(
    probes: pa.RecordBatch, entries: pa.RecordBatch
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield row indices of (query, entry) pairs whose keys differ in exactly ``flips`` bits."""
    all_keys = np.arange(1 << entries["table_bits"][0].as_py())
    bucket_sizes = np.bincount(entries["key"].to_numpy(), minlength=len(all_keys))
    bucket_starts = np.cumsum(bucket_sizes) - bucket_sizes
    keys = probes["key"].to_numpy()
    flips = probes["flips"].to_numpy()
    for hamming_weight in np.unique(flips):
        masks = all_keys[np.bitwise_count(all_keys) == hamming_weight]
        [query_idx] = np.nonzero(flips == hamming_weight)
        max_per_query = max(
            len(masks), min(len(masks) * bucket_sizes.max(), len(entries))
        )
        for batch in np.array_split(
            query_idx, len(query_idx) * max_per_query // _PROBE_BATCH_SIZE + 1
        ):
            probe_keys = (keys[batch, None] ^ masks).ravel()
            num_hits = bucket_sizes[probe_keys]
            offsets = np.repeat(
                bucket_starts[probe_keys] - np.cumsum(num_hits) + num_hits, num_hits
            )
            yield np.repeat(batch.repeat(len(masks)), num_hits), offsets + np.arange(
                len(offsets)
            )


def _words(codes: pa.ListArray) -> np.ndarray:
    return codes.flatten().to_numpy().view(np.uint64).reshape(len(codes), -1)
