"""Exact top-k lexical search using term-at-a-time scoring with accumulator pruning.

Each input partition is split into shards of bounded size, each with its own inverted index. This
avoids shuffling text and spreads the postings of very common terms over many small rows. A search
joins its query terms to the posting lists and ranks each shard independently, using corpus-wide
statistics. Merging the per-shard results gives the global top k.

Within a shard, terms are processed rarest first (Moffat and Zobel, 1996). Once the upper bound of
the remaining terms falls below the k-th partial score, no more accumulators are created, and the
long posting lists of common terms are only probed for existing candidates.

Scores are BM25 with k1 = 0.8 and b = 0.9, computed as integers so summation order has no effect::

    weight = floor(1000 * ln((2 * documents + 2) / (2 * documents with the term + 1)))
    m      = 100 - 90 + (90 * length * documents) div (length of all documents)
    score  = sum of weight * ((10^9 * tf) div (1000 * tf + 8 * m))
"""

import math
import string
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    asc_nulls_last,
    col,
    collect_set,
    desc,
    explode,
    floor,
    lit,
    ln,
    pmod,
    regexp_extract_all,
    sequence,
    struct,
    translate,
)

from tonewatch.llm import units
from tonewatch.operators.relational import top_per_group
from tonewatch.workspace import materialize

# A term is a run of ASCII letters, ASCII digits or non-ASCII characters.
TERM_PATTERN = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"

# BM25's term saturation in tenths, and its length normalisation in hundredths.
K1_TENTHS, B_HUNDREDTHS = 8, 90

SHARD_BYTES = 16 << 20
BLOCK_ITEMS = 1000

# UTF-8 byte lookup table matching TERM_PATTERN: lower-cases term bytes and maps separators to 0.
_FOLDED = bytes(b if b > 0x7F or chr(b).isalnum() else 0 for b in range(256)).lower()

SHARD_SCHEMA = (
    "term string, docs int, places array<int>, counts array<int>, ids array<long>"
)


@dataclass(frozen=True)
class LexicalIndex:
    """A sharded inverted index that can be reused across searches.

    ``shards`` holds each shard's document ``ids`` in ascending order, and their ``lengths``.
    ``postings`` has one row per shard and term, with the document frequency (``docs``), indices
    into the shard's arrays (``places``) and term frequencies (``counts``). ``documents`` is the
    number of documents with at least one term, and ``length`` is their total token count.
    """

    shards: DataFrame
    postings: DataFrame
    documents: int
    length: int


class PostingList(NamedTuple):
    """A term's postings within a shard.

    ``places`` holds the document indices in ascending order, ``gains`` the term's score
    contribution to each document, and ``bound`` the maximum contribution.
    """

    places: np.ndarray
    gains: np.ndarray
    bound: int


class Ranking(NamedTuple):
    """A shard's top document indices and scores, and the number of accumulators used."""

    places: np.ndarray
    scores: np.ndarray
    accumulators: int


def build_index(docs: DataFrame, shard_bytes: int = SHARD_BYTES) -> LexicalIndex:
    """Index each row's full ``text`` in one pass and materialize the result in the shared folder.

    Only A to Z are lower-cased. Null and empty texts have no terms and never match. Each row is a
    separate document, even if its id is null or duplicated. Other columns are ignored.
    ``shard_bytes`` bounds memory without affecting results, though a very long text can exceed it.
    """
    return index_from_postings(
        materialize(build_postings(docs, shard_bytes), "lexical-index")
    )


def build_postings(docs: DataFrame, shard_bytes: int = SHARD_BYTES) -> DataFrame:
    """Build one index row per ``shard`` and term, plus a null-term metadata row per shard."""

    def index_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first_shard_id = TaskContext.get().partitionId() << 32
        for shard_id, block in enumerate(
            units.iter_text_blocks(batches, shard_bytes), first_shard_id
        ):
            yield _build_shard_rows(shard_id, block.sort_by("doc_id"))

    texts_df = docs.select(col("doc_id").cast("long"), units.sanitized_text())
    return texts_df.mapInArrow(index_partition, f"shard long, {SHARD_SCHEMA}")


def index_from_postings(postings: DataFrame) -> LexicalIndex:
    """Create an index, with corpus statistics, from the stored output of ``build_postings``."""
    shards_df = postings.filter("term IS NULL").withColumnRenamed("counts", "lengths")
    shard_length = aggregate("lengths", lit(0).cast("long"), lambda acc, x: acc + x)
    num_docs, total_length = shards_df.agg(F.sum("docs"), F.sum(shard_length)).first()
    return LexicalIndex(
        shards_df.select("shard", "ids", "lengths"),
        postings.filter("term IS NOT NULL").drop("ids"),
        num_docs or 0,
        total_length or 0,
    )


def search(
    index: LexicalIndex, items: DataFrame, k: int = 10, block_items: int = BLOCK_ITEMS
) -> DataFrame:
    """Return item_id, rank, doc_id and score for the top ``k`` matches of each item's ``text``.

    Query terms are deduplicated, and only positive scores are returned. Ties are broken by
    ascending doc_id, nulls last. Rows with the same item_id, including null, are merged into one
    query. An item with no terms has no matches, and the result is empty if either input is empty.
    Each task ranks one shard for about ``block_items`` items, regardless of the total item count.
    """
    if k < 1:
        raise ValueError("k must be at least 1")
    num_blocks = max(math.ceil(items.count() / block_items), 1)
    postings_df = index.postings.join(
        _compute_term_weights(index, items, num_blocks), "term"
    ).drop("term", "docs")
    shards_df = index.shards.withColumn(
        "block", explode(sequence(lit(0), lit(num_blocks - 1)))
    )
    num_docs = index.documents
    total_length = index.length

    def rank_cogroup(shard_postings: pa.Table, shard: pa.Table) -> pa.Table:
        return _rank_shard(shard_postings, shard, num_docs, total_length, k)

    candidates_df = (
        postings_df.groupBy("shard", "block")
        .cogroup(
            shards_df.toDF("own_shard", *shards_df.columns[1:]).groupBy(
                "own_shard", "block"
            )
        )
        .applyInArrow(rank_cogroup, "item_id long, doc_id long, score long")
    )
    top_k_df = top_per_group(
        candidates_df, ["item_id"], [desc("score"), asc_nulls_last("doc_id")], k
    )
    return top_k_df.select("item_id", "rank", "doc_id", "score")


def top_k_documents(posting_lists: Sequence[PostingList], size: int, k: int) -> Ranking:
    """Return the top ``k`` of ``size`` documents, given posting lists ordered rarest term first."""
    scores = np.zeros(size, np.int64)
    remaining_bound = sum(postings.bound for postings in posting_lists)
    threshold = 0
    num_processed = 0
    candidates = np.empty(0, np.int64)
    # Use '>=' because a new document that ties the k-th score can still win the tie-break on id.
    while num_processed < len(posting_lists) and remaining_bound >= threshold:
        postings = posting_lists[num_processed]
        scores[postings.places] += postings.gains
        num_processed = num_processed + 1
        remaining_bound = remaining_bound - postings.bound
        candidates = np.flatnonzero(scores)
        threshold = _kth_highest(scores[candidates], k)

    num_accumulators = len(candidates)
    candidate_scores = scores[candidates]
    for postings in posting_lists[num_processed:]:
        is_competitive = candidate_scores + remaining_bound >= _kth_highest(
            candidate_scores, k
        )
        candidates = candidates[is_competitive]
        candidate_scores = candidate_scores[is_competitive]
        idx = np.minimum(
            np.searchsorted(postings.places, candidates), len(postings.places) - 1
        )
        candidate_scores += np.where(
            postings.places[idx] == candidates, postings.gains[idx], 0
        )
        remaining_bound -= postings.bound
    top_indices = np.argsort(-candidate_scores, kind="stable")[:k]
    return Ranking(
        candidates[top_indices], candidate_scores[top_indices], num_accumulators
    )


def _kth_highest(scores: np.ndarray, k: int) -> int:
    return np.partition(scores, -k)[-k] if len(scores) >= k else 0


def _tokenize(texts: pa.Array) -> pa.LargeListArray:
    data, offsets = units.text_bytes(texts)
    folded = np.frombuffer(data.tobytes().translate(_FOLDED), np.uint8)
    in_term = folded > 0
    continues_term = np.zeros(len(data) + 1, bool)
    continues_term[1:-1] = in_term[:-1] & in_term[1:]
    continues_term[offsets] = False
    starts = np.flatnonzero(in_term & ~continues_term[:-1])
    ends = np.flatnonzero(in_term & ~continues_term[1:])
    term_offsets = np.append(0, np.cumsum(ends + 1 - starts))
    return units.build_unit_lists(
        folded[in_term], term_offsets, np.searchsorted(starts, offsets)
    )


def _build_shard_rows(shard_id: int, block: pa.RecordBatch) -> pa.RecordBatch:
    """Build one row per term in the shard, followed by a null-term row of document metadata."""
    terms = _tokenize(block["text"])
    term_freqs = units.count_unit_frequencies(terms)
    doc_lengths = terms.value_lengths().to_numpy()
    offsets = units.run_offsets(term_freqs.unit, len(term_freqs.units))

    def to_list_array(starts: np.ndarray, values: pa.Array) -> pa.ListArray:
        return pa.ListArray.from_arrays(
            np.append(starts, len(values)).astype(np.int32), values
        )

    return pa.record_batch(
        {
            "shard": np.full(len(offsets), shard_id),
            "term": pa.concat_arrays([term_freqs.units, pa.nulls(1, pa.string())]),
            "docs": pa.array(
                np.append(np.diff(offsets), np.count_nonzero(doc_lengths)), pa.int32()
            ),
            "places": to_list_array(offsets, pa.array(term_freqs.text, pa.int32())),
            "counts": to_list_array(
                offsets, pa.array(np.append(term_freqs.count, doc_lengths), pa.int32())
            ),
            "ids": to_list_array(np.zeros_like(offsets), block["doc_id"]),
        }
    )


def _compute_term_weights(
    index: LexicalIndex, items: DataFrame, num_blocks: int
) -> DataFrame:
    """Return the ``items``, document frequency (``df``) and IDF ``weight`` per block and term.

    The result is materialized so that Spark uses its actual size to decide whether to broadcast it.
    """
    text = translate(
        units.sanitized_text(), string.ascii_uppercase, string.ascii_lowercase
    )
    item = struct(col("item_id").cast("long").alias("id"))
    query_terms_df = items.select(
        pmod(F.hash(item), lit(num_blocks)).alias("block"),
        item.alias("item"),
        explode(regexp_extract_all(text, lit(TERM_PATTERN), 0)).alias("term"),
    )
    query_terms_df = materialize(
        query_terms_df.groupBy("block", "term").agg(collect_set("item").alias("items"))
    )
    postings_df = index.postings.join(query_terms_df, "term", "left_semi")
    doc_freqs_df = postings_df.groupBy("term").agg(F.sum("docs").alias("df"))
    idf_ratio = lit(2.0 * index.documents + 2) / (2 * col("df") + 1)
    weights_df = doc_freqs_df.withColumn("weight", floor(1000 * ln(idf_ratio)))
    return materialize(
        query_terms_df.join(weights_df.filter("weight > 0"), "term"), "search-terms"
    )


def _rank_shard(
    postings: pa.Table, shard: pa.Table, num_docs: int, total_length: int, k: int
) -> pa.Table:
    """Return the shard's top ``k`` documents for each item with at least one matching term."""
    if not len(postings):
        return pa.table(
            {name: pa.nulls(0, pa.int64()) for name in ("item_id", "doc_id", "score")}
        )
    doc_ids = shard["ids"][0].values
    doc_lengths = shard["lengths"][0].as_py()
    postings = postings.sort_by("df").combine_chunks().to_batches()[0]
    # Use Python integers because the product can overflow 64 bits in a very large corpus.
    norms = np.array(
        [
            100 - B_HUNDREDTHS + B_HUNDREDTHS * n * num_docs // total_length
            for n in doc_lengths
        ]
    )
    posting_lists = _build_posting_lists(postings, norms)

    encoded_items = pc.dictionary_encode(
        postings["items"].flatten().field("id"), null_encoding="encode"
    )
    item_indices = encoded_items.indices.to_numpy()
    term_indices = (
        postings["items"]
        .value_parent_indices()
        .to_numpy()[np.argsort(item_indices, kind="stable")]
    )
    rankings = [
        top_k_documents(
            [posting_lists[term_idx] for term_idx in item_terms], len(doc_ids), k
        )
        for item_terms in np.split(
            term_indices, np.cumsum(np.bincount(item_indices))[:-1]
        )
    ]
    hit_item_indices = np.repeat(
        np.arange(len(rankings)), [len(ranking.places) for ranking in rankings]
    )
    return pa.table(
        {
            "item_id": encoded_items.dictionary.take(hit_item_indices),
            "doc_id": doc_ids.take(
                np.concatenate([ranking.places for ranking in rankings])
            ),
            "score": np.concatenate([ranking.scores for ranking in rankings]),
        }
    )


def _build_posting_lists(
    postings: pa.RecordBatch, norms: np.ndarray
) -> list[PostingList]:
    sizes = postings["places"].value_lengths().to_numpy()
    doc_indices = postings["places"].flatten().to_numpy().astype(np.int64)
    tf = postings["counts"].flatten().to_numpy().astype(np.int64)
    scores = 10**9 * tf // (1000 * tf + K1_TENTHS * norms[doc_indices])
    scores *= np.repeat(postings["weight"].to_numpy(), sizes)
    starts = np.cumsum(sizes) - sizes
    upper_bounds = np.maximum.reduceat(scores, starts).tolist()
    return list(
        map(
            PostingList,
            np.split(doc_indices, starts[1:]),
            np.split(scores, starts[1:]),
            upper_bounds,
        )
    )
