"""Tests for NN-descent and multi-index hashing against brute-force search."""

import math

import numpy as np
import pytest
from pyspark.sql.functions import col

from tests.llm.corpus import components, with_conflicting_columns
from tests.support import column, make_df, rows, write_tables
from tonewatch.llm import nn_descent, queries
from tonewatch.llm.hamming_search import find_nearest_codes, sign_code
from tonewatch.llm.nn_descent import DescentConfig, find_near_duplicate_vectors

EMBEDDING_SCHEMA = "vec_id long, embedding array<double>, label int"
RESULT_COLUMNS = "vec_id", "n_links", "component_id", "kept"


def embeddings(spark, vectors, labels):
    entries = [
        {"vec_id": vec_id, "embedding": vector, "label": label}
        for vec_id, (vector, label) in enumerate(zip(vectors, labels))
    ]
    return make_df(spark, EMBEDDING_SCHEMA, *entries)


def generate_clustered_vectors(sizes: list[int], noise: float) -> np.ndarray:
    rng = np.random.default_rng(1)
    centroids = np.repeat(rng.normal(size=(len(sizes), 24)), sizes, axis=0)
    return rng.permutation(centroids + noise * rng.normal(size=centroids.shape))


def brute_force_near_duplicates(vectors: np.ndarray, labels: np.ndarray) -> list[tuple]:
    normalized = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    adjacency = (normalized @ normalized.T >= 0.98) & (labels[:, None] == labels)
    component_ids = components(
        list(range(len(normalized))), list(zip(*np.nonzero(adjacency)))
    )
    return [
        (n, adjacency[n].sum() - 1, component_ids[n], component_ids[n] == n)
        for n in range(len(normalized))
    ]


def test_matches_brute_force_for_pairs_full_neighbour_lists_and_large_clusters(spark):
    vectors = generate_clustered_vectors(
        [300, 40, 24, *[4] * 30, *[1] * 200], noise=0.11
    )
    vectors = np.concatenate([vectors, vectors[:50], 3 * vectors[:5]])
    labels = (vectors[:, 0] * 1000).astype(int) % 2
    config = DescentConfig(neighbours=3, max_neighbours=12, window=48, tile_rows=50)
    result_df = find_near_duplicate_vectors(
        embeddings(spark, vectors.tolist(), labels.tolist()), 0.98, config
    )
    assert rows(result_df, *RESULT_COLUMNS) == brute_force_near_duplicates(
        vectors, labels
    )


def test_nn_descent_finds_neighbours_missing_from_initial_graph(spark, tmp_path):
    vectors = generate_clustered_vectors(
        [30] * 10 + [12] * 30 + [2] * 50 + [1] * 500, noise=0.1
    )
    labels = np.zeros(len(vectors), int)
    df = embeddings(spark, vectors.tolist(), labels.tolist())
    result_df = queries.embedding_near_duplicates(
        spark, write_tables(tmp_path, embeddings=df)
    )
    assert rows(result_df, *RESULT_COLUMNS) == brute_force_near_duplicates(
        vectors, labels
    )
    assert result_df.first().audit_recall == 1

    with pytest.raises(RuntimeError, match=r"found only [1-6]\d\.\d%"):
        find_near_duplicate_vectors(df, 0.98, DescentConfig(max_rounds=0, max_passes=1))


def test_dense_cluster_is_counted_without_pairwise_comparison(spark, monkeypatch):
    monkeypatch.setattr(nn_descent, "_count_tile", None)
    vectors = generate_clustered_vectors([5000], noise=0.02)
    result_df = find_near_duplicate_vectors(
        embeddings(spark, vectors.tolist(), [0] * 5000)
    )
    assert set(rows(result_df, "n_links", "component_id", "audit_recall")) == {
        (4999, 0, 1.0)
    }


@pytest.mark.parametrize("sizes, recall", [([1] * 300, None), ([2] + [1] * 300, 1.0)])
def test_recall_is_reported_only_when_measured(spark, sizes, recall):
    vectors = generate_clustered_vectors(sizes, noise=0.05)
    df = embeddings(spark, vectors.tolist(), [0] * len(vectors))
    assert (
        find_near_duplicate_vectors(df, 0.98, DescentConfig(audit_rows=2))
        .first()
        .audit_recall
        == recall
    )


def test_handles_edge_case_vectors(spark):
    invalid = [None, [], [0.0, 0.0], [1.0, None], [1.0, math.nan], [1.0, math.inf]] * 2
    valid = [
        [1e300, 0.0],
        [1e-300, 0.0],
        [0.98001, 0.19894],
        [0.97999, -0.19905],
        [1.0, 0.0, 0.0],
    ]
    df = embeddings(
        spark, [*invalid, *valid, *[[1.0, 0.0]] * 3], [1] * 17 + [None, None, 2]
    )
    null_id_duplicate = {"vec_id": None, "embedding": [1.0, 0.0], "label": 2}
    result_df = find_near_duplicate_vectors(
        with_conflicting_columns(
            df.union(make_df(spark, EMBEDDING_SCHEMA, null_id_duplicate)), "space"
        )
    )
    expected = {12: (2, 12), 13: (2, 12), 14: (2, 12), 19: (1, 19), None: (1, 19)}
    assert {row[0]: row[1:] for row in rows(result_df, *RESULT_COLUMNS)} == {
        n: (*expected.get(n, (0, n)), expected.get(n, (0, n))[1] == n)
        for n in [None, *range(20)]
    }
    assert rows(find_near_duplicate_vectors(df.limit(0))) == []


def make_codes_df(spark, codes: dict):
    return make_df(
        spark,
        "id long, code array<long>",
        *[{"id": n, "code": c} for n, c in codes.items()]
    )


@pytest.mark.parametrize("words, block_rows", [(1, 40), (2, 8192)])
def test_nearest_codes_match_brute_force(spark, words, block_rows):
    rng = np.random.default_rng(words)
    codes = rng.integers(-(2**63), 2**63, (600, words))
    codes[:100] = codes[0]
    codes[100:300] = (
        codes[0] ^ (1 << rng.integers(0, 20, (200, 3))).sum(axis=1)[:, None]
    )
    df = make_codes_df(spark, dict(enumerate(codes.tolist())))

    expected = []
    for query_id in range(0, 600, 25):
        distances = np.bitwise_count((codes ^ codes[query_id]).view(np.uint64)).sum(
            axis=1
        )
        top_k = np.argsort(distances, kind="stable")[:5]
        expected += [
            (query_id, rank, n, distances[n]) for rank, n in enumerate(top_k, start=1)
        ]
    assert (
        rows(find_nearest_codes(df.filter("id % 25 = 0"), df, 5, block_rows))
        == expected
    )


def test_handles_edge_case_codes(spark):
    df = make_codes_df(spark, {1: [1], 2: None, None: [1], 3: [], 4: [None]})
    df = with_conflicting_columns(df.union(df), "distance", "bound")
    result_df = find_nearest_codes(df.filter("id <= 2"), df)
    assert rows(result_df) == [(1, 1, 1, 0), (1, 2, 3, 1), (1, 3, 4, 1)]
    assert rows(find_nearest_codes(df, df.limit(0))) == []
    assert rows(find_nearest_codes(df.limit(0), df)) == []


def test_sign_code_sets_bits_for_positive_values(spark):
    vectors = [None, [], [1.0, None, math.nan, -0.0, 2.0], [-1.0] * 63 + [1.0, 1.0]]
    assert column(spark, "array<float>", vectors, sign_code(col("value"))) == [
        None,
        [0],
        [17],
        [-(2**63), 1],
    ]
