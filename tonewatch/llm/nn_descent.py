"""Near-duplicate embedding detection with NN-descent (Dong, Charikar and Li, 2011).

1. Initialise each distinct vector's neighbour list from nearby rows in random-projection sort
   orders. Only sign sketches are sorted; full vectors are joined in for candidate pairs only.
2. In each round, compare a vector's neighbours with each other and update their lists. A list
   that contains only links is saturated and doubles in size. Neighbours beyond twice the threshold
   angle are dropped, so isolated vectors need no further work.
3. Keep pairs at or above the threshold as links and compute connected components. A cluster of n
   near duplicates has n^2 links, too many for the neighbour lists. Links of a dense node (one that
   saturates the maximum list size) are therefore counted rather than stored: in bulk where the
   triangle inequality guarantees them, and by tiled comparison otherwise.
4. Audit recall by comparing a sample of vectors against all vectors. If recall is too low, run
   another pass with new projections.
"""

import math
import warnings
from collections.abc import Iterator
from contextlib import ExitStack
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    avg,
    ceil,
    coalesce,
    col,
    collect_list,
    collect_set,
    count,
    count_if,
    desc,
    exists,
    explode,
    expr,
    first,
    forall,
    greatest,
    isnotnull,
    least,
    lit,
    log2,
    monotonically_increasing_id,
    posexplode,
    sort_array,
    sqrt,
    struct,
    when,
    xxhash64,
)

from tonewatch.llm.tiles import pair_tiles, side
from tonewatch.operators.graphs import connected_components
from tonewatch.operators.relational import top_per_group, union_all
from tonewatch.workspace import materialize, materialized

_PAIR_SCHEMA = "node long, neighbour long"
_OFFER = f"{_PAIR_SCHEMA}, cosine double"
_OFFER_COLUMNS = ["node", "neighbour", "cosine"]
_CODE_BITS = 62
_SKETCH_BITS = 128
_STRIP_ROWS = 128

# Maximum sketch Hamming distance for a link, in standard deviations above the expected distance.
_SKETCH_DEVIATIONS = 6

Batches = Iterator[pa.RecordBatch]


@dataclass(frozen=True)
class DescentConfig:
    """NN-descent tuning parameters. No setting can link a pair below the threshold.

    Neighbour lists start with ``neighbours`` entries and double up to ``max_neighbours``. Initial
    candidates come from the ``window`` rows on either side, using enough sort orders that an
    isolated pair is missed with an estimated probability of at most ``seed_miss``. The recall audit
    samples up to ``audit_rows`` vectors. The search stops at ``min_recall``; after ``max_passes``
    it warns, or raises if recall is below ``required_recall``.
    """

    neighbours: int = 5
    max_neighbours: int = 40
    window: int = 256
    seed_miss: float = 0.001
    max_rounds: int = 12
    audit_rows: int = 2000
    min_recall: float = 0.99
    required_recall: float = 0.9
    max_passes: int = 5
    tile_rows: int = 1024


def find_near_duplicate_vectors(
    embeddings: DataFrame,
    threshold: float = 0.98,
    descent: DescentConfig = DescentConfig(),
) -> DataFrame:
    """Link (``vec_id``, ``embedding``, ``label``) rows with cosine similarity >= ``threshold``.

    For each row, return its number of links (``n_links``), the smallest id in its connected
    component (``component_id``), whether it has that id (``kept``), and the run's ``audit_recall``:
    the mean fraction of links found per sampled vector. If no uniformly sampled vector has a link,
    the audit resamples from vectors with known links and so cannot detect missed isolated pairs.
    If there are none of those either, recall is unknown and reported as null.

    Only rows with the same label and vector dimension are compared, in double precision. Rows with
    a null label, or a vector that is null, empty, zero or has a null or non-finite element, get no
    links. Duplicate rows link to each other. A null id is the component id only if all ids in the
    component are null. Other columns are ignored, and empty input produces empty output.
    """
    vector = col("embedding")
    is_finite = forall(vector, lambda x: coalesce(F.abs(x) < math.inf, lit(False)))
    is_valid = isnotnull("label") & is_finite & exists(vector, lambda x: x != 0)
    blocking_key = xxhash64("label", F.size(vector))
    digest = struct(
        xxhash64(blocking_key, vector), xxhash64(F.reverse(vector), blocking_key)
    )
    hashed = embeddings.select(
        "vec_id",
        when(is_valid, digest).alias("digest"),
        blocking_key.alias("space"),
        "embedding",
    )
    nodes = materialize(
        hashed.filter(isnotnull("digest"))
        .groupBy("digest", "space")
        .agg(
            first("embedding").alias("vector"),
            F.min("vec_id").alias("first_id"),
            count("*").alias("copies"),
        )
        .withColumn("node", monotonically_increasing_id()),
        "vectors",
    )
    link_counts, recall = _search(nodes, threshold, descent)

    component_ids = link_counts.groupBy("component").agg(
        F.min("first_id").alias("component_id")
    )
    digest_results = link_counts.join(component_ids, "component").select(
        "digest", (col("links") + col("copies") - 1).alias("n_links"), "component_id"
    )
    component_id = coalesce("component_id", "vec_id")
    return (
        hashed.select("vec_id", "digest")
        .join(digest_results, "digest", "left")
        .select(
            "vec_id",
            coalesce("n_links", lit(0)).alias("n_links"),
            component_id.cast("long").alias("component_id"),
            component_id.eqNullSafe(col("vec_id")).alias("kept"),
            lit(recall).alias("audit_recall"),
        )
    )


def _search(
    nodes: DataFrame, threshold: float, descent: DescentConfig
) -> tuple[DataFrame, float | None]:
    """Run NN-descent; return the nodes with ``component`` and ``links``, and the audited recall."""
    num_orders = _required_sort_orders(nodes.count(), threshold, descent)
    ground_truth = _sample_exact_link_counts(
        nodes, nodes, threshold, descent.audit_rows
    )
    neighbours = _RoundCheckpoint("neighbours")
    links = _RoundCheckpoint("links")
    with neighbours.stored, links.stored:
        for attempt in range(descent.max_passes):
            order_ids = range(attempt * num_orders, (attempt + 1) * num_orders)
            candidates, active_nodes = (
                _initial_candidates(nodes, order_ids, threshold, descent),
                None,
            )
            for _ in range(descent.max_rounds + 1):
                with materialized(candidates, "offers") as candidates:
                    neighbours.replace(
                        _update_neighbour_lists(
                            neighbours.rows, candidates, threshold, descent
                        )
                    )
                    links.replace(_add_links(links.rows, candidates, threshold))
                if neighbours.rows.filter("fresh AND NOT crowded").isEmpty():
                    break
                # Only initialisation adds nodes, so filter out the other vectors once per pass.
                active_nodes = active_nodes or materialize(
                    nodes.join(neighbours.rows, "node", "left_semi"), "near"
                )
                candidates = _neighbours_of_neighbours(
                    active_nodes, neighbours.rows, threshold, descent
                )

            link_counts = _count_links(
                nodes, neighbours.rows, links.rows, threshold, descent
            )
            link_counts = materialize(link_counts, "linked")
            recall = _recall(link_counts, ground_truth)
            if recall is None and not links.rows.isEmpty():
                linked = nodes.join(
                    link_counts.filter("links > 0"), "node", "left_semi"
                )
                recall = _recall(
                    link_counts,
                    _sample_exact_link_counts(
                        nodes, linked, threshold, descent.audit_rows
                    ),
                )
            if recall is None or recall >= descent.min_recall:
                return link_counts, recall

    message = f"The audit found only {recall:.1%} of the links."
    if recall < descent.required_recall:
        raise RuntimeError(
            f"{message} Allow a wider window, more rounds or more passes."
        )
    warnings.warn(message, stacklevel=3)
    return link_counts, recall


class _RoundCheckpoint:
    """Checkpoint of the latest round's ``rows``, deleted once the next round is materialized."""

    def __init__(self, label: str):
        self.label = label
        self.rows = None
        self.stored = ExitStack()

    def replace(self, df: DataFrame) -> None:
        with self.stored.pop_all():
            self.rows = self.stored.enter_context(materialized(df, self.label))


def _add_links(
    links: DataFrame | None, candidates: DataFrame, threshold: float
) -> DataFrame:
    endpoints = least("node", "neighbour").alias("a"), greatest(
        "node", "neighbour"
    ).alias("b")
    new_links = candidates.filter(col("cosine") >= threshold).select(*endpoints)
    return (new_links if links is None else new_links.union(links)).distinct()


def _recall(link_counts: DataFrame, ground_truth: DataFrame) -> float | None:
    mean_recall = avg(least(col("links") / col("true_links"), lit(1.0)))
    return link_counts.join(ground_truth, "node").agg(mean_recall).first()[0]


def _angle(cosine: float) -> float:
    return math.acos(min(max(cosine, -1.0), 1.0))


def _min_neighbour_similarity(threshold: float) -> float:
    """Return the cosine of twice the threshold angle.

    Vectors further apart than this cannot both link to the same node.
    """
    return math.cos(min(2 * _angle(threshold), math.pi))


def _required_sort_orders(size: int, threshold: float, descent: DescentConfig) -> int:
    """Estimate the number of sort orders needed to meet the ``seed_miss`` rate.

    Two vectors sort close together if their codes share a prefix that few other rows have.
    """
    bit_match_prob = 1 - _angle(threshold) / math.pi
    collision_prob = bit_match_prob ** math.log2(max(size / (2 * descent.window), 1))
    return max(
        math.ceil(math.log(descent.seed_miss) / math.log(1 - min(collision_prob, 0.9))),
        1,
    )


def _initial_candidates(
    nodes: DataFrame, order_ids: range, threshold: float, descent: DescentConfig
) -> DataFrame:
    """Generate candidates by sorting on random-projection signs, which spreads clusters evenly."""

    def compute_codes(batches: Batches) -> Batches:
        for batch in batches:
            unit_vectors = _normalize_to_matrix(batch["vector"])
            sketch = np.packbits(
                _random_projection_signs(
                    unit_vectors, (order_ids.start, 1), _SKETCH_BITS
                ),
                axis=1,
            )
            high, low = sketch.view(np.int64).T
            for order_id in order_ids:
                code = _random_projection_signs(
                    unit_vectors, (order_id, 0), _CODE_BITS
                ) @ (1 << np.arange(_CODE_BITS))
                group = batch["space"].to_numpy() ^ order_id
                yield pa.record_batch(
                    {
                        "group": group,
                        "code": code,
                        "node": batch["node"],
                        "high": high,
                        "low": low,
                    }
                )

    def score_pairs(batches: Batches) -> Batches:
        for batch in batches:
            cosine = (
                _normalize_to_matrix(batch["vector"])
                * _normalize_to_matrix(batch["other"])
            ).sum(axis=1)
            for endpoint_cols in (["node", "neighbour"], ["neighbour", "node"]):
                candidates = pa.record_batch(
                    [*batch.select(endpoint_cols).columns, cosine], _OFFER_COLUMNS
                )
                yield candidates.filter(cosine >= _min_neighbour_similarity(threshold))

    flip_prob = _angle(threshold) / math.pi
    max_distance = _SKETCH_BITS * flip_prob + _SKETCH_DEVIATIONS * math.sqrt(
        _SKETCH_BITS * flip_prob * (1 - flip_prob)
    )
    pairs = (
        nodes.select("node", "space", "vector")
        .mapInArrow(
            compute_codes, "group long, code long, node long, high long, low long"
        )
        .repartitionByRange("group", "code", "node")
        .sortWithinPartitions("group", "code", "node")
        .mapInArrow(
            partial(_find_candidate_pairs, reach=descent.window, bits=max_distance),
            _PAIR_SCHEMA,
        )
        .distinct()
    )
    return (
        pairs.join(nodes.select("node", "vector").hint("merge"), "node")
        .join(
            nodes.selectExpr("node AS neighbour", "vector AS other").hint("merge"),
            "neighbour",
        )
        .mapInArrow(score_pairs, _OFFER)
    )


def _random_projection_signs(
    unit_vectors: np.ndarray, seed: tuple[int, int], bits: int
) -> np.ndarray:
    return (
        unit_vectors
        @ np.random.default_rng(seed).normal(size=(unit_vectors.shape[1], bits))
        > 0
    )


def _find_candidate_pairs(batches: Batches, reach: int, bits: float) -> Batches:
    """Pair each row with the nearest sketch within ``reach`` rows and Hamming distance ``bits``.

    Each row is also paired with the next row within those limits, which keeps clusters connected.
    """
    for batch in batches:
        groups = batch["group"].to_numpy()
        nodes = batch["node"].to_numpy()
        high, low = (batch[half].to_numpy().view(np.uint64) for half in ("high", "low"))
        min_distance = np.full(len(batch), bits + 1)
        match_indices = np.full((2, len(batch)), -1)
        for offset in range(min(reach, len(batch) - 1), 0, -1):
            distance = np.bitwise_count(high[offset:] ^ high[:-offset])
            distance += np.bitwise_count(low[offset:] ^ low[:-offset])
            matches = np.flatnonzero(
                (distance <= bits) & (groups[offset:] == groups[:-offset])
            )
            match_indices[1, matches] = matches + offset
            for src, dst in ((matches, matches + offset), (matches + offset, matches)):
                closer = distance[matches] < min_distance[src]
                min_distance[src[closer]], match_indices[0, src[closer]] = (
                    distance[matches][closer],
                    dst[closer],
                )
        src = nodes[np.nonzero(match_indices >= 0)[1]]
        dst = nodes[match_indices[match_indices >= 0]]
        yield pa.record_batch(
            {"node": np.minimum(src, dst), "neighbour": np.maximum(src, dst)}
        )


def _neighbours_of_neighbours(
    nodes: DataFrame, neighbours: DataFrame, threshold: float, descent: DescentConfig
) -> DataFrame:
    """Generate candidates by comparing each node's forward and reverse neighbours pairwise.

    This local join only runs where a list that can still grow has gained a new entry.
    """
    is_active = expr("fresh AND NOT crowded AS fresh")
    forward = neighbours.select(
        col("node").alias("group"), col("neighbour").alias("node"), is_active
    )
    reverse = neighbours.filter("NOT crowded").selectExpr(
        "neighbour AS group", "node", "cosine", "fresh"
    )
    order_by = [desc("fresh"), desc("cosine"), "node"]
    reverse = top_per_group(reverse, ["group"], order_by, descent.max_neighbours)
    members = (
        forward.union(reverse.select(*forward.columns))
        .groupBy("group")
        .agg(collect_set("node").alias("members"), F.max("fresh").alias("fresh"))
        .filter("fresh AND size(members) > 1")
        .select("group", explode("members").alias("node"))
    )
    return (
        members.join(nodes.select("node", "vector").hint("merge"), "node")
        .repartition("group")
        .sortWithinPartitions("group")
        .mapInArrow(
            partial(_compare_groups, threshold=threshold, descent=descent), _OFFER
        )
    )


def _update_neighbour_lists(
    neighbours: DataFrame | None,
    candidates: DataFrame,
    threshold: float,
    descent: DescentConfig,
) -> DataFrame:
    """Merge candidates into each node's nearest-neighbour list.

    ``fresh`` flags new entries, and ``crowded`` flags lists saturated at the maximum size.
    """
    combined = candidates.withColumn("fresh", lit(True))
    if neighbours is not None:
        combined = combined.union(neighbours.select(*candidates.columns, lit(False)))
    pairs = combined.groupBy("node", "neighbour").agg(
        F.max("cosine").alias("cosine"), F.min("fresh").alias("fresh")
    )
    nearest = top_per_group(
        pairs, ["node"], [desc("cosine"), "neighbour"], descent.max_neighbours
    )
    link_count = count_if(col("cosine") >= threshold).over(Window.partitionBy("node"))
    doublings = greatest(ceil(log2((col("links") + 1) / descent.neighbours)), lit(0))
    return (
        nearest.withColumn("links", link_count)
        .filter(col("rank") <= descent.neighbours * F.pow(2, doublings))
        .select(
            *combined.columns, (col("links") >= descent.max_neighbours).alias("crowded")
        )
    )


def _count_links(
    nodes: DataFrame,
    neighbours: DataFrame,
    links: DataFrame,
    threshold: float,
    descent: DescentConfig,
) -> DataFrame:
    """Return each node's ``component`` and its number of ``links`` to rows of other nodes."""
    dense_nodes = neighbours.filter("crowded").select("node", "crowded").distinct()
    members = materialize(
        nodes.join(connected_components(links), "node")
        .join(dense_nodes, "node", "left")
        .select(
            "component",
            "node",
            "vector",
            "copies",
            isnotnull("crowded").alias("crowded"),
        ),
        "members",
    )
    sparse_nodes = members.filter("NOT crowded")
    sparse_links = (
        links.selectExpr("stack(2, a, b, b, a) AS (node, other)")
        .join(sparse_nodes.select("node"), "node")
        .join(sparse_nodes.selectExpr("node AS other", "copies AS links"), "other")
    )
    counts = union_all(
        sparse_links.select("node", "links"),
        _count_dense_node_links(members, threshold, descent.tile_rows),
        members.select("node", "component"),
    ).groupBy("node")
    counts = counts.agg(
        F.sum("links").alias("links"), F.max("component").alias("component")
    )
    return nodes.join(counts, "node", "left").select(
        "node",
        "digest",
        "first_id",
        "copies",
        coalesce("component", "node").alias("component"),
        coalesce("links", lit(0)).alias("links"),
    )


def _count_dense_node_links(
    members: DataFrame, threshold: float, tile_rows: int
) -> DataFrame:
    """Return partial counts per ``node`` of the ``links`` with a dense (``crowded``) endpoint.

    Dense nodes within half the threshold angle of their centroid form a core in which every pair
    is linked. Core nodes are therefore never compared with each other, however large the cluster.
    """
    unit_vector = arrow_udf(_normalize_to_lists, "array<double>")("vector")
    dense_nodes = members.filter("crowded").withColumn("unit", unit_vector)
    centroids = (
        dense_nodes.select("component", posexplode("unit"))
        .groupBy("component", "pos")
        .agg(F.sum("col").alias("total"))
        .groupBy("component")
        .agg(
            sort_array(collect_list(struct("pos", "total")))["total"].alias("centre"),
            sqrt(F.sum(F.pow("total", 2))).alias("length"),
        )
    )
    dot_product = expr(
        "aggregate(zip_with(unit, centre, (a, b) -> a * b), 0D, (a, b) -> a + b)"
    )
    in_core = dot_product > col("length") * (math.cos(_angle(threshold) / 2) + 1e-12)
    # Materialize the centroids so Spark has size statistics to broadcast them or split a skewed group.
    dense_nodes = dense_nodes.join(materialize(centroids, "centres"), "component")
    dense_nodes = materialize(
        dense_nodes.select(*members.columns, in_core.alias("core")), "crowds"
    )
    core = dense_nodes.filter("core")
    periphery = dense_nodes.filter("NOT core")
    sparse_nodes = members.filter("NOT crowded")
    core_sizes = materialize(
        core.groupBy("component").agg(F.sum("copies").alias("size")), "cores"
    )

    def tag_nodes(
        pairing: int, nodes: DataFrame, emit_counts: bool = True
    ) -> DataFrame:
        tag_cols = lit(pairing).alias("pairing"), lit(emit_counts).alias("credited")
        return nodes.select("component", "node", "vector", "copies", *tag_cols)

    tiles = pair_tiles(
        tag_nodes(0, periphery).union(tag_nodes(1, core)),
        union_all(
            tag_nodes(0, periphery, emit_counts=False),
            tag_nodes(0, core),
            tag_nodes(0, sparse_nodes),
            tag_nodes(1, sparse_nodes),
        ),
        ["component", "pairing"],
        tile_rows,
    )
    tile_counts = tiles.applyInArrow(
        lambda tile: _count_tile(tile, threshold), "node long, links long"
    )
    return (
        core.join(core_sizes, "component")
        .selectExpr("node", "size - copies AS links")
        .union(tile_counts)
    )


def _sample_exact_link_counts(
    nodes: DataFrame, population: DataFrame, threshold: float, sample_size: int
) -> DataFrame:
    """Compute ``true_links`` for a uniform sample of ``population``, omitting unlinked nodes."""
    vectors = nodes.select("node", "space", "vector", "copies")
    sample = (
        population.orderBy(xxhash64("digest"))
        .limit(sample_size)
        .select(*vectors.columns)
        .toArrow()
    )
    broadcast_sample = nodes.sparkSession.sparkContext.broadcast(
        sample.combine_chunks().to_batches()
    )

    def count_sample_links(batches: Batches) -> Batches:
        for batch in batches:
            for sample_batch in broadcast_sample.value:
                counts = np.zeros(len(sample_batch), np.int64)
                for start in range(0, len(batch), 4 * _STRIP_ROWS):
                    chunk = batch.slice(start, 4 * _STRIP_ROWS)
                    same_space = (
                        sample_batch["space"].to_numpy()[:, None]
                        == chunk["space"].to_numpy()
                    )
                    counts += (
                        _links(sample_batch, chunk, threshold) & same_space
                    ) @ chunk["copies"].to_numpy()
                yield pa.record_batch(
                    {"node": sample_batch["node"], "links": counts}
                ).filter(counts > 0)

    partial_counts = vectors.mapInArrow(count_sample_links, "node long, links long")
    return materialize(
        partial_counts.groupBy("node").agg(F.sum("links").alias("true_links")), "audit"
    )


def _compare_groups(
    batches: Batches, threshold: float, descent: DescentConfig
) -> Batches:
    """Yield each row's nearest candidates within its ``group``, whose rows must be contiguous.

    Each row's lowest-similarity link is also included, to connect adjacent dense clusters.
    """
    max_group_size = 2 * descent.max_neighbours
    for batch in batches:
        unit_vectors = _normalize_to_matrix(batch["vector"])
        nodes = batch["node"].to_numpy()
        groups = batch["group"].to_numpy()
        candidates = []
        for start in range(0, len(batch), _STRIP_ROWS):
            chunk = slice(start, start + _STRIP_ROWS)
            window = slice(
                max(start - max_group_size, 0), start + _STRIP_ROWS + max_group_size
            )
            cosines = unit_vectors[chunk] @ unit_vectors[window].T
            cosines[
                (groups[chunk, None] != groups[window])
                | (nodes[chunk, None] == nodes[window])
            ] = -2

            ranked = np.sort(cosines, axis=1)[:, ::-1]
            link_counts = (ranked >= threshold).sum(axis=1)
            top_k = link_counts.clip(descent.neighbours, descent.max_neighbours).clip(
                1, ranked.shape[1]
            )
            cutoff = np.take_along_axis(ranked, top_k[:, None] - 1, axis=1)
            selected = cosines >= cutoff.clip(_min_neighbour_similarity(threshold))
            selected &= selected.cumsum(axis=1) <= 2 * top_k[:, None]
            farthest_link = np.where(cosines >= threshold, cosines, 2).argmin(axis=1)
            selected[link_counts > 0, farthest_link[link_counts > 0]] = True
            row_idx, col_idx = np.nonzero(selected)
            candidates.append(
                (
                    nodes[chunk][row_idx],
                    nodes[window][col_idx],
                    cosines[row_idx, col_idx],
                )
            )
        if candidates:
            columns = [np.concatenate(column) for column in zip(*candidates)]
            yield pa.record_batch(columns, _OFFER_COLUMNS)


def _count_tile(tile: pa.Table, threshold: float) -> pa.Table:
    """Count links between a tile's two sides, for all left nodes and ``credited`` right nodes."""
    left = side(tile, "left")
    right = side(tile, "right")
    adjacency = _links(left, right, threshold)
    emit_mask = right["credited"].to_numpy(zero_copy_only=False)
    nodes = left["node"].to_numpy(), right["node"].to_numpy()[emit_mask]
    counts = (
        adjacency @ right["copies"].to_numpy(),
        left["copies"].to_numpy() @ adjacency[:, emit_mask],
    )
    return pa.table({"node": np.concatenate(nodes), "links": np.concatenate(counts)})


def _links(left: pa.RecordBatch, right: pa.RecordBatch, threshold: float) -> np.ndarray:
    """Return the boolean adjacency matrix between left and right nodes, excluding self-links."""
    left_vectors = _normalize_to_matrix(left["vector"])
    right_vectors = _normalize_to_matrix(right["vector"])
    dim = min(left_vectors.shape[1], right_vectors.shape[1])
    is_distinct = left["node"].to_numpy()[:, None] != right["node"].to_numpy()
    return (left_vectors[:, :dim] @ right_vectors[:, :dim].T >= threshold) & is_distinct


def _normalize_to_lists(vectors: pa.Array) -> pa.Array:
    lengths = vectors.value_lengths().to_numpy()
    unit_vectors = _normalize_to_matrix(vectors)
    offsets = np.append(0, lengths.cumsum()).astype(np.int32)
    return pa.ListArray.from_arrays(
        offsets, unit_vectors[np.arange(unit_vectors.shape[1]) < lengths[:, None]]
    )


def _normalize_to_matrix(vectors: pa.ListArray) -> np.ndarray:
    """Return a float64 matrix of L2-normalised rows, zero-padding shorter vectors."""
    lengths = vectors.value_lengths().to_numpy()
    matrix = np.zeros((len(vectors), lengths.max(initial=1)))
    matrix[np.arange(matrix.shape[1]) < lengths[:, None]] = vectors.flatten().to_numpy()
    matrix /= np.abs(matrix).max(axis=1, keepdims=True)
    return matrix / np.linalg.norm(matrix, axis=1, keepdims=True)
