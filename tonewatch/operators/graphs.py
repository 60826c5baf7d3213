"""Iterative graph algorithms implemented with joins and partial aggregates.

No step collects a node's neighbours into one row, so a high-degree node is just a skewed join key,
which adaptive query execution splits. Lineage is truncated by writing to shared storage.
"""

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    coalesce,
    col,
    count,
    count_if,
    explode,
    greatest,
    least,
    lit,
    min_by,
    monotonically_increasing_id,
    when,
    xxhash64,
)

from tonewatch.operators.relational import broadcast_if_small
from tonewatch.workspace import CheckpointManager, materialize


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each ``node`` of the undirected edges ``(a, b)`` with its connected ``component``.

    Uses randomised contraction (Bögeholz, Brand and Todor, 2020): each node is mapped to the
    neighbour with the lowest hash, itself included. The graph is expected to shrink by a constant
    factor per round, so even a long chain takes only a logarithmic number of rounds.
    """
    edges = materialize(edges.select("a", "b"), "edges")
    mappings = []
    while not mappings or not edges.isEmpty():
        representative = min_by("near", xxhash64("near", lit(len(mappings))))
        mapping = materialize(
            edges.select(explode(array("a", "b")).alias("node"), "a", "b")
            .select("node", explode(array("a", "b")).alias("near"))
            .groupBy("node")
            .agg(representative.alias("target")),
            "moves",
        )
        mappings.append(mapping)
        contracted = _remap_nodes(
            _remap_nodes(edges, "a", mapping), "b", mapping
        ).filter("a <> b")
        endpoints = least("a", "b").alias("a"), greatest("a", "b").alias("b")
        edges = materialize(contracted.select(*endpoints).distinct(), "edges")

    # Compose the mappings in reverse, smallest first, so that each is joined only once.
    labels = mappings.pop()
    for mapping in reversed(mappings):
        labels = _remap_nodes(
            mapping.withColumnRenamed("target", "component"), "component", labels
        )
        labels = labels.withColumnRenamed("component", "target")
    labels = labels.select("node", col("target").alias("component"))
    return materialize(labels, "components") if mappings else labels


def page_rank(
    edges: DataFrame, iterations: int = 20, damping: float = 0.85
) -> DataFrame:
    """Compute the PageRank of each ``node`` of the distinct edges ``(src, dst)``. Ranks sum to 1.

    A dangling node (one with no outgoing edges) distributes its ``rank`` evenly over all nodes.
    The edges are read several times, so materialize them first.
    """
    out_degrees = (
        edges.selectExpr("stack(2, src, 1, dst, 0) AS (node, outgoing)")
        .groupBy("node")
        .agg(F.sum("outgoing").alias("degree"))
    )
    nodes = materialize(
        out_degrees.withColumn("number", monotonically_increasing_id()), "nodes"
    )
    node_count, dangling_count = nodes.agg(
        count("*"), count_if(col("degree") == 0)
    ).first()
    if not node_count:
        return nodes.select("node", lit(0.0).alias("rank"))
    uniform_rank = 1 / node_count

    # Add a zero-weight self-loop to every node so that none is dropped between iterations.
    links = materialize(
        edges.join(nodes.selectExpr("node AS src", "number AS sender", "degree"), "src")
        .join(nodes.selectExpr("node AS dst", "number"), "dst")
        .selectExpr("sender", "number", "1 / degree AS share", "false AS dead_end")
        .union(nodes.selectExpr("number", "number", "0D", "degree = 0")),
        "links",
    )
    ranks = nodes.select("number", lit(uniform_rank).alias("rank"))
    dangling_mass = dangling_count * uniform_rank
    incoming_rank = F.sum(col("rank") * col("share"))
    next_dangling_mass = F.sum(when(col("dead_end"), col("rank")))
    checkpoints = CheckpointManager()
    for _ in range(iterations):
        base_rank = (1 - damping + damping * dangling_mass) * uniform_rank
        source_ranks = broadcast_if_small(
            ranks.selectExpr("number AS sender", "rank"), node_count
        )
        new_ranks = (
            links.join(source_ranks, "sender")
            .groupBy("number")
            .agg(
                (base_rank + damping * incoming_rank).alias("rank"),
                bool_or("dead_end").alias("dead_end"),
            )
        )
        observation = Observation()
        ranks = checkpoints.advance(
            new_ranks.observe(observation, next_dangling_mass.alias("stranded"))
        )
        dangling_mass = observation.get["stranded"] or 0.0
    return nodes.join(ranks, "number").select("node", "rank")


def _remap_nodes(df: DataFrame, column: str, mapping: DataFrame) -> DataFrame:
    joined = df.join(mapping.withColumnRenamed("node", column), column, "left")
    return joined.withColumn(column, coalesce("target", column)).drop("target")
