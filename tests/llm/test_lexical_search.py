"""Tests that ranked search matches exhaustive scoring while allocating few score accumulators."""

import math
import random
import re
from collections import Counter

import numpy as np
import pytest

from tests.llm.corpus import (
    assert_query_matches_sql,
    docs,
    generate_text,
    with_conflicting_columns,
)
from tests.support import get_data_dir, make_df, physical_plan, rows
from tonewatch.llm import queries
from tonewatch.llm.lexical_search import (
    PostingList,
    top_k_documents,
    build_index,
    search,
)
from tonewatch.llm.lexical_store import StoredIndex


def items(spark, *entries: tuple):
    records = [{"item_id": item_id, "text": text} for item_id, text in entries]
    return make_df(spark, "item_id long, text string", *records)


def terms(text: str | None) -> list[bytes]:
    return re.findall(rb"[0-9a-z\x80-\xff]+", (text or "").encode().lower())


def brute_force_search(
    doc_rows: list[tuple], query_rows: list[tuple], k: int
) -> Counter:
    term_freqs = [
        (doc_id, Counter(terms(text))) for doc_id, text in doc_rows if terms(text)
    ]
    num_docs = len(term_freqs)
    total_terms = sum(tf.total() for _, tf in term_freqs)
    doc_freqs = Counter(term for _, tf in term_freqs for term in tf)

    def score_document(tf: Counter, query_terms: set) -> int:
        length_norm = 10 + 90 * tf.total() * num_docs // total_terms
        return sum(
            math.floor(1000 * math.log((2 * num_docs + 2) / (2 * doc_freqs[term] + 1)))
            * (10**9 * tf[term] // (1000 * tf[term] + 8 * length_norm))
            for term in query_terms
        )

    results = Counter()
    for query_id in {item_id for item_id, _ in query_rows}:
        query_terms = {
            term
            for item_id, text in query_rows
            if item_id == query_id
            for term in terms(text)
        }
        hits = [
            (doc_id, score)
            for doc_id, tf in term_freqs
            if (score := score_document(tf, query_terms))
        ]
        hits.sort(key=lambda hit: (-hit[1], hit[0] is None, hit[0] or 0))
        results.update(
            (query_id, rank, *hit) for rank, hit in enumerate(hits[:k], start=1)
        )
    return results


def test_benchmark_query_matches_reference_sql(spark):
    assert_query_matches_sql(spark, queries.benchmark_matches, get_data_dir("sf0.01"))


@pytest.mark.parametrize("shard_bytes, block_items", [(1 << 20, 1000), (2000, 4)])
def test_results_are_independent_of_shard_and_block_size(
    spark, shard_bytes, block_items
):
    rng = random.Random(3)
    vocabulary = [f"w{n}" for n in range(150)] + ["É", "é", "電池", "W1", "a_b", "x y"]

    def sample_text(max_words: int) -> str:
        weights = [1 / (1 + n % 150) for n in range(len(vocabulary))]
        return ", ".join(rng.choices(vocabulary, weights, k=rng.randint(1, max_words)))

    duplicate_text = sample_text(20)
    doc_rows = [
        (doc_id, duplicate_text if doc_id % 3 == 0 else sample_text(40))
        for doc_id in rng.sample(range(-99, 999), 400)
    ]
    query_rows = [
        (0, duplicate_text),
        *[(item_id, sample_text(12)) for item_id in range(1, 15)],
    ]
    docs_df = docs(
        spark, *[{"doc_id": doc_id, "text": text} for doc_id, text in doc_rows]
    ).repartition(3)
    results_df = search(
        build_index(docs_df, shard_bytes), items(spark, *query_rows), 5, block_items
    )
    assert Counter(rows(results_df)) == brute_force_search(doc_rows, query_rows, 5)
    assert not re.search("Cartesian|NestedLoop", physical_plan(results_df))


def test_incremental_index_matches_full_corpus_scores(spark, tmp_path):
    doc_rows = [
        (doc_id, generate_text(doc_id % 25, 10 + doc_id % 7)) for doc_id in range(60)
    ]
    doc_rows += [doc_rows[0], (None, doc_rows[1][1]), (70, None), (71, "")]
    query_rows = [(item_id, generate_text(item_id, 6)) for item_id in range(8)]
    queries_df = items(spark, *query_rows)
    store = StoredIndex(spark, str(tmp_path))
    assert search(store.read(), queries_df).count() == 0

    def add_batch(batch_id: str, batch_rows: list[tuple]) -> bool:
        batch_df = docs(
            spark, *[{"doc_id": doc_id, "text": text} for doc_id, text in batch_rows]
        )
        return store.add(batch_df.coalesce(1), batch_id, shard_bytes=500)

    assert (
        add_batch("first", doc_rows[:20])
        and add_batch("empty", [])
        and add_batch("second", doc_rows[20:])
    )
    assert not add_batch("first", doc_rows)
    results_df = search(StoredIndex(spark, str(tmp_path)).read(), queries_df, 4)
    assert (
        Counter(rows(results_df))
        == brute_force_search(doc_rows, query_rows, 4)
        != Counter()
    )


def test_common_terms_contribute_to_scores_without_new_accumulators():
    rare = PostingList(np.array([3, 500, 900]), np.array([100, 100, 101]), 101)
    common = PostingList(np.arange(1000), np.where(np.arange(1000) == 500, 9, 1), 9)
    ranking = top_k_documents([rare, common], 1000, k=2)
    assert ranking.accumulators == 3
    assert (ranking.places.tolist(), ranking.scores.tolist()) == (
        [500, 900],
        [109, 102],
    )


def test_document_that_can_only_tie_is_not_pruned():
    posting_lists = [
        PostingList(np.array([7]), np.array([5]), 5),
        PostingList(np.array([2]), np.array([5]), 5),
    ]
    assert top_k_documents(posting_lists, 10, k=1).places.tolist() == [2]


def test_accumulator_pruning_matches_exhaustive_scoring():
    rng = np.random.default_rng(5)
    pruned_runs = 0
    for _ in range(300):
        posting_lists, total_scores = [], np.zeros(60, np.int64)
        for size in sorted(rng.integers(1, 60, rng.integers(1, 8))):
            doc_indices = np.sort(rng.choice(60, size, replace=False))
            term_scores = rng.integers(0, 2 + 60 // size, size)
            posting_lists.append(
                PostingList(doc_indices, term_scores, term_scores.max())
            )
            total_scores[doc_indices] += term_scores
        ranking = top_k_documents(posting_lists, 60, k=3)
        expected = sorted((-score, i) for i, score in enumerate(total_scores) if score)[
            :3
        ]
        assert list(zip(-ranking.scores, ranking.places)) == expected
        pruned_runs += ranking.accumulators < np.count_nonzero(total_scores)
    assert pruned_runs > 100


def test_search_handles_edge_cases(spark):
    doc_rows = [
        (1, None),
        (2, ""),
        (3, "?!"),
        (4, "red fox"),
        (4, "red fox"),
        (None, "red fox"),
    ]
    doc_rows += [
        (9, "Red FOX"),
        (5, generate_text(1, 80_000) + " needle"),
        (2**62, "hen"),
    ]
    query_rows = [(1, None), (2, "..."), (3, "absent"), (4, "fox fox"), (4, "hen")]
    query_rows += [(None, "NEEDLE red")]
    docs_df = docs(
        spark, *[{"doc_id": doc_id, "text": text} for doc_id, text in doc_rows]
    )
    index = build_index(
        with_conflicting_columns(docs_df, "term", "shard", "item_id"),
        shard_bytes=10_000,
    )
    results_df = search(
        index,
        with_conflicting_columns(items(spark, *query_rows), "doc_id", "block", "score"),
    )
    assert Counter(rows(results_df)) == brute_force_search(doc_rows, query_rows, 10)
    assert rows(search(index, items(spark))) == []


@pytest.mark.parametrize("texts", [(), (None, "")])
def test_corpus_without_terms_returns_no_rows(spark, texts):
    assert (
        rows(search(build_index(docs(spark, *texts)), items(spark, (1, "fox")))) == []
    )
