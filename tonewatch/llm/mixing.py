"""Mix sources to target weights with a low-discrepancy schedule, using only DataFrame operations.

Each source's documents are shuffled once per epoch and split into blocks with a fixed word count.
Each source is assigned a subrange of the unit interval. Slot ``i`` goes to the source whose range
contains the i-th point of the golden-ratio sequence, and a source's n-th slot holds its n-th block.
The points are evenly distributed, so any contiguous part of the mix is close to the target weights.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    asc_nulls_last,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    expr,
    floor,
    greatest,
    least,
    lit,
    regexp_count,
    row_number,
    sequence,
    shiftright,
    sort_array,
    split,
    struct,
    try_divide,
    when,
    xxhash64,
)

from tonewatch.llm.columns import document_key, key_documents, deduplicate_by_key
from tonewatch.operators.ordered import with_running_sum
from tonewatch.operators.relational import get_shuffle_partitions
from tonewatch.workspace import materialize

_WORD_PATTERN = r"[^\x20\x09-\x0D]+"
_WORD_END_PATTERN = r"(?<=[^\x20\x09-\x0D])(?=[\x20\x09-\x0D])"
_GOLDEN_FRACTION = "0.618033988749894848BD"


@dataclass(frozen=True)
class Mix:
    """A mixing plan. Null is a valid source, and ``source_no`` is the zero-based source index.

    ``documents``: key, source_no and size in words.
    ``sources``: source, source_no, weight, source_size and target in words.
    ``segments``: the scheduled document spans. Each covers ``words`` words of document ``key`` in
    a given ``epoch``, starting at the zero-based ``first_word``, and sits at ``offset`` within
    ``slot``. Sorting by slot and offset gives the training order; slot numbers have gaps only
    towards the end.
    """

    documents: DataFrame
    sources: DataFrame
    segments: DataFrame

    def uses(self) -> DataFrame:
        """Return the ``words`` used and starting ``place`` (slot, offset) per ``key`` and epoch."""
        return self.segments.groupBy("key", "epoch").agg(
            F.min(struct("slot", "offset")).alias("place"),
            F.sum("words").alias("words"),
        )

    def usage(self) -> DataFrame:
        """Return each document's doc_id, size, source size and target, and words used (``taken``).

        ``slots`` lists the starting slot of each occurrence of the document in the mix.
        """
        slots = sort_array(collect_list("place.slot")).alias("slots")
        usage_df = self.uses().groupBy("key").agg(F.sum("words").alias("taken"), slots)
        return (
            self.documents.join(usage_df, "key", "left")
            .join(self.sources, "source_no")
            .select(
                "key.doc_id",
                "size",
                "source_size",
                "target",
                coalesce("taken", lit(0)).alias("taken"),
                "source",
                coalesce("slots", array()).alias("slots"),
            )
        )


def mix_sources(
    docs: DataFrame,
    weights: DataFrame | Sequence[float],
    budget: float = 1.0,
    max_repeats: float = 2.0,
    block_words: int = 1024,
    seed: int = 0,
) -> Mix:
    """Plan a mix of ``budget`` times the word count of ``docs``, which needs a ``source`` column.

    ``weights`` is either a DataFrame of ``source`` and ``weight``, where missing sources default
    to 0, or a sequence cycled over the sources in code point order, nulls last. Each source is
    capped at ``max_repeats`` times its size, and any shortfall is redistributed to the others by
    weight. Targets are rounded to whole words, so one document per source may be truncated.

    Null and empty texts have size 0 and are never sampled; very long texts span multiple blocks.
    Rows are deduplicated by id and text, keeping the source that sorts first. Other columns are
    ignored regardless of name, and empty input gives empty tables. The result is deterministic for
    a given input and ``seed``, regardless of partitioning.
    """
    word_count = coalesce(regexp_count("text", lit(_WORD_PATTERN)), lit(0)).cast("long")
    doc_sizes_df = materialize(
        docs.select(document_key().alias("key"), "source", word_count.alias("size"))
        .groupBy("key")
        .agg(
            F.min(col("source").cast("string")).alias("source"),
            F.max("size").alias("size"),
        ),
        "sizes",
    )
    sources_df = materialize(
        _compute_source_targets(
            doc_sizes_df, weights, budget, max_repeats, block_words
        ),
        "sources",
    )
    source_lookup_df = sources_df.select(struct("source").alias("name"), "source_no")
    documents_df = doc_sizes_df.withColumn("name", struct("source")).join(
        source_lookup_df, "name"
    )
    documents_df = documents_df.select("key", "source_no", "size")

    segments_df = _blocks(
        documents_df, sources_df, math.ceil(max_repeats), block_words, seed
    )
    scheduled_df = segments_df.join(_build_schedule(sources_df), ["source_no", "block"])
    columns = "slot", "offset", "source_no", "key", "epoch", "first_word", "words"
    return Mix(
        documents_df, sources_df.drop("quota", "blocks"), scheduled_df.select(*columns)
    )


def apply_mix(docs: DataFrame, mix: Mix, with_places: bool = False) -> DataFrame:
    """Return one row of ``docs`` per occurrence in the mix, preserving the input columns.

    Partially used documents are truncated to the selected words. Each partition is sorted in
    schedule order, so it follows the target weights independently. ``with_places`` adds each row's
    starting ``slot`` and ``offset``, which define a global order across partitions.
    """
    occurrences_df = mix.uses().join(mix.documents.select("key", "size"), "key")
    first_words = F.slice(
        split("row.text", _WORD_END_PATTERN), 1, col("words").cast("int")
    )
    truncated_text = when(col("words") < col("size"), array_join(first_words, ""))
    row = col("row").withField("text", coalesce(truncated_text, "row.text"))
    if with_places:
        row = row.withField("slot", col("place.slot")).withField(
            "offset", col("place.offset")
        )
    scheduled_df = (
        deduplicate_by_key(key_documents(docs))
        .join(occurrences_df, "key")
        .sortWithinPartitions("place")
    )
    return scheduled_df.select(row.alias("row")).select("row.*")


def _compute_source_targets(
    doc_sizes: DataFrame,
    weights: DataFrame | Sequence[float],
    budget: float,
    max_repeats: float,
    block_words: int,
) -> DataFrame:
    """Compute each source's word target. The unpartitioned windows see only one row per source."""
    name_window = Window.orderBy(asc_nulls_last("source"))
    sources_df = doc_sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    sources_df = sources_df.withColumn("source_no", row_number().over(name_window) - 1)
    if isinstance(weights, DataFrame):
        weights_df = weights.groupBy(col("source").alias("listed")).agg(
            F.max("weight").alias("given")
        )
        sources_df = sources_df.join(weights_df, expr("source <=> listed"), "left")
        weight = greatest(col("given").cast("double"), lit(0.0))
    else:
        weight = lit([float(value) for value in weights])[
            col("source_no") % len(weights)
        ]
    cap = when(weight > 0, max_repeats * col("source_size").cast("double")).otherwise(
        0.0
    )
    sources_df = sources_df.select(
        "source", "source_no", "source_size", weight.alias("weight"), cap.alias("cap")
    )

    # Water-filling: sources reach their caps in order of cap / weight. Each row's level is the
    # remaining budget per unit weight if all preceding sources are capped. The maximum level applies.
    fill_window = Window.orderBy(try_divide("cap", "weight"), "source_no")
    unbounded_window = fill_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )

    def sum_preceding(column: str) -> Column:
        preceding_window = fill_window.rowsBetween(Window.unboundedPreceding, -1)
        return coalesce(F.sum(column).over(preceding_window), lit(0.0))

    remaining_budget = budget * F.sum("source_size").over(
        unbounded_window
    ) - sum_preceding("cap")
    level = try_divide(
        remaining_budget,
        F.sum("weight").over(unbounded_window) - sum_preceding("weight"),
    )
    return (
        sources_df.withColumn("level", level)
        .withColumn(
            "target",
            least("cap", col("weight") * F.max("level").over(unbounded_window)),
        )
        .withColumn("quota", least(F.round("target"), floor("cap")).cast("long"))
        .withColumn("blocks", ceil(col("quota") / block_words))
        .drop("level", "cap")
    )


def _blocks(
    documents: DataFrame, sources: DataFrame, epochs: int, block_words: int, seed: int
) -> DataFrame:
    """Shuffle each source's documents, truncate to its quota, and split at ``block`` boundaries."""
    quotas_df = sources.select("source_no", "quota", "source_size")
    doc_epochs_df = (
        documents.filter("size > 0")
        .join(quotas_df, "source_no")
        .withColumn("epoch", explode(sequence(lit(0), lit(epochs - 1))))
        .filter("epoch * source_size < quota")
        .withColumn("draw", xxhash64("key", "epoch", lit(seed)))
    )
    slice_id = shiftright("draw", 64 - _slice_count(documents).bit_length())
    cumulative_df = with_running_sum(
        doc_epochs_df, ["source_no", "epoch"], ["draw", "key"], slice_id, col("size")
    )
    doc_start = col("epoch") * col("source_size") + col("running") - col("size")
    first_block = expr(f"begin div {block_words}")
    last_block = expr(f"(end - 1) div {block_words}")
    segment_start = greatest("begin", col("block") * block_words)
    segment_end = least("end", (col("block") + 1) * block_words)
    return (
        cumulative_df.withColumns(
            {"begin": doc_start, "end": least(doc_start + col("size"), "quota")}
        )
        .filter("begin < end")
        .withColumn("block", explode(sequence(first_block, last_block)))
        .select(
            "source_no",
            "block",
            "key",
            "epoch",
            (segment_start % block_words).alias("offset"),
            (segment_start - col("begin")).alias("first_word"),
            (segment_end - segment_start).alias("words"),
        )
    )


def _build_schedule(sources: DataFrame) -> DataFrame:
    """Assign each ``slot`` to a source, with ``block`` as its rank among that source's slots."""
    total_blocks, num_sources = sources.agg(
        coalesce(F.sum("blocks"), lit(0)), count("*")
    ).first()

    # Each source covers the range [low, high) of ``total_blocks``. Binning into about one cell per
    # source turns the range join with the points into an equi-join.
    cell_width = max(total_blocks // max(num_sources, 1), 1)
    high = F.sum("blocks").over(Window.orderBy("source_no"))
    ranges_df = (
        sources.filter("blocks > 0")
        .select(
            "source_no",
            "blocks",
            (high - col("blocks")).alias("low"),
            high.alias("high"),
        )
        .withColumn(
            "cell",
            expr(
                f"explode(sequence(low div {cell_width}, (high - 1) div {cell_width}))"
            ),
        )
    )

    # Gaps between n golden-ratio points are always below 2 / n, so generating two points per block
    # guarantees enough slots for every source. Points beyond a source's last block are unused.
    points_df = sources.sparkSession.range(2 * total_blocks).selectExpr(
        "id AS slot",
        f"CAST(floor((id + 1) * {_GOLDEN_FRACTION} % 1 * {total_blocks}) AS long) AS unit",
    )
    assigned_df = (
        points_df.withColumn("cell", expr(f"unit div {cell_width}"))
        .join(ranges_df, "cell")
        .filter("low <= unit AND unit < high")
        .select("slot", "source_no")
    )
    slice_id = expr(f"slot div {2 * total_blocks // _slice_count(sources) + 1}")
    ranked_df = with_running_sum(assigned_df, ["source_no"], ["slot"], slice_id, lit(1))
    return ranked_df.select("slot", "source_no", (col("running") - 1).alias("block"))


def _slice_count(df: DataFrame) -> int:
    """Return the number of slices per source, enough to spread a skewed source across all tasks."""
    return 2 * get_shuffle_partitions(df)
