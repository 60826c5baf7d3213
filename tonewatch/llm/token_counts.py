"""Count tokens per document without materializing token ids.

Each distinct pre-token in the corpus is tokenized once. Its piece count is joined to the
documents' pre-token frequencies, and the products are summed per document.

The join has two equivalent paths. The most frequent pre-tokens, which are the hot keys and account
for most rows, are broadcast and joined map-side. Only the remaining pre-tokens are shuffled.
"""

import hashlib
from collections.abc import Iterator
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    floor,
    inline,
    length,
    lit,
    log2,
    monotonically_increasing_id,
    sha2,
    unhex,
    when,
)

from tonewatch.llm.columns import make_arrow_udf
from tonewatch.llm.pre_tokens import PieceCounter
from tonewatch.llm.units import (
    count_unit_frequencies,
    run_offsets,
    iter_text_blocks,
    sanitized_text,
)
from tonewatch.workspace import materialize

# Maximum number of pre-tokens to broadcast. With keys of at most 32 bytes, this is under 24 MB.
COMMON_PRE_TOKENS = 500_000

_KEY_BYTES = 32
_BLOCK_BYTES = 8 << 20

_PARTIAL_COUNT_SCHEMA = (
    "doc_id long, n_bytes long, common_tokens long, "
    "rare array<struct<pre_token: string, frequency: long>>"
)


def count_tokens(
    docs: DataFrame,
    counter: PieceCounter,
    limit: int = 4096,
    common: int = COMMON_PRE_TOKENS,
) -> DataFrame:
    """Return ``doc_id``, ``n_bytes``, ``n_tokens`` and ``over_limit`` for each row of ``docs``.

    Texts are never truncated, and counts exclude BOS and EOS tokens. A null text is treated as
    empty (zero bytes and tokens), and invalid UTF-8 bytes count as U+FFFD. Every row is counted
    separately, including duplicates and rows with a null id. Other columns are ignored, and empty
    input produces empty output. ``common`` caps the number of broadcast pre-tokens and does not
    affect the result.

    Both passes over the texts run eagerly and are materialized in the shared directory.
    """
    texts = docs.select(col("doc_id").cast("long"), sanitized_text())
    vocabulary = materialize(piece_vocabulary(texts, counter), "pre-tokens")
    common_vocab, rare_vocab = _split_by_doc_frequency(vocabulary, common)
    partial_counts = _count_common_tokens(texts, counter, common_vocab)
    partial_counts = materialize(
        partial_counts.withColumn("row", monotonically_increasing_id()), "counts"
    )
    rare_counts = (
        partial_counts.select("row", inline("rare"))
        .join(rare_vocab, "pre_token")
        .groupBy("row")
        .agg(F.sum(col("frequency") * col("pieces")).alias("rare_tokens"))
    )
    total = col("common_tokens") + coalesce("rare_tokens", lit(0))
    return partial_counts.join(rare_counts, "row", "left").select(
        "doc_id",
        "n_bytes",
        total.alias("n_tokens"),
        (total > limit).alias("over_limit"),
    )


def piece_vocabulary(docs: DataFrame, counter: PieceCounter) -> DataFrame:
    """Return each distinct ``pre_token``, its document frequency (``docs``) and its ``pieces``."""

    def count_doc_frequencies(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for block in iter_text_blocks(batches, _BLOCK_BYTES):
            frequencies = count_unit_frequencies(counter.pre_tokens(block["text"]))
            yield pa.record_batch(
                {"pre_token": frequencies.units, "docs": np.bincount(frequencies.unit)}
            )

    piece_count_udf = make_arrow_udf(docs.sparkSession, counter.pieces, "int")
    return (
        docs.select(sanitized_text())
        .mapInArrow(count_doc_frequencies, "pre_token string, docs long")
        .groupBy("pre_token")
        .agg(F.sum("docs").alias("docs"))
        .withColumn("pieces", piece_count_udf("pre_token"))
    )


def _split_by_doc_frequency(
    vocabulary: DataFrame, max_common: int
) -> tuple[DataFrame, DataFrame]:
    """Split the vocabulary into up to ``max_common`` of the most frequent pre-tokens and the rest.

    The cutoff comes from a log-scale histogram with four bins per doubling (at most 252 rows).
    """
    frequency_bin = floor(4 * log2("docs"))
    histogram = sorted(
        vocabulary.filter("docs > 1").groupBy(frequency_bin).count().collect(),
        reverse=True,
    )
    cumulative_counts = accumulate(count for _, count in histogram)
    common_bins = [
        row[0]
        for row, total in zip(histogram, cumulative_counts)
        if total <= max_common
    ]
    is_common = frequency_bin >= common_bins[-1] if common_bins else lit(False)
    return vocabulary.filter(is_common), vocabulary.filter(~is_common)


def _count_common_tokens(
    texts: DataFrame, counter: PieceCounter, common_vocab: DataFrame
) -> DataFrame:
    """Return each text's token count from ``common_vocab`` and its rare pre-token frequencies."""
    raw = col("pre_token").cast("binary")
    key = when(length(raw) < _KEY_BYTES, raw).otherwise(unhex(sha2(raw, 256)))
    table = common_vocab.select(key.alias("key"), "pieces").toArrow().combine_chunks()
    broadcast_lookup = texts.sparkSession.sparkContext.broadcast(table)

    def compute_partial_counts(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        lookup = broadcast_lookup.value
        for block in iter_text_blocks(batches, _BLOCK_BYTES):
            frequencies = count_unit_frequencies(counter.pre_tokens(block["text"]))
            lookup_indices = pc.index_in(
                _keys(frequencies.units), lookup["key"].cast(pa.binary())
            )
            pieces = (
                lookup["pieces"]
                .take(lookup_indices)
                .fill_null(-1)
                .to_numpy()[frequencies.unit]
            )
            token_counts = np.zeros(len(block), np.int64)
            np.add.at(
                token_counts,
                frequencies.text,
                frequencies.count * np.maximum(pieces, 0),
            )

            rare_indices = np.flatnonzero(pieces < 0)
            rare_indices = rare_indices[
                np.argsort(frequencies.text[rare_indices], kind="stable")
            ]
            offsets = run_offsets(frequencies.text[rare_indices], len(block))
            entries = pa.StructArray.from_arrays(
                [
                    frequencies.units.take(frequencies.unit[rare_indices]),
                    frequencies.count[rare_indices],
                ],
                ["pre_token", "frequency"],
            )
            yield pa.record_batch(
                {
                    "doc_id": block["doc_id"],
                    "n_bytes": pc.binary_length(block["text"]).cast(pa.int64()),
                    "common_tokens": token_counts,
                    "rare": pa.ListArray.from_arrays(offsets, entries),
                }
            )

    return texts.mapInArrow(compute_partial_counts, _PARTIAL_COUNT_SCHEMA)


def _keys(pre_tokens: pa.Array) -> pa.Array:
    """Return bounded-size broadcast keys: raw bytes for short pre-tokens, SHA-256 for long ones."""
    raw = pre_tokens.cast(pa.binary())
    is_long = pc.greater_equal(pc.binary_length(raw), _KEY_BYTES)
    digests = [
        hashlib.sha256(value).digest() for value in raw.filter(is_long).to_pylist()
    ]
    return pc.replace_with_mask(raw, is_long, pa.array(digests, pa.binary()))
