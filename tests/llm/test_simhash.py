"""Tests for SimHash fingerprints and near-duplicate groups against a Python reference."""

import random
import re

import numpy as np
import pytest
import xxhash
from hypothesis import given
from hypothesis import strategies as st

from tests.llm.corpus import components, docs, generate_text, with_conflicting_columns
from tests.support import make_df, rows
from tonewatch.llm import simhash
from tonewatch.llm.simhash import (
    drop_near_duplicates,
    fingerprint,
    near_duplicate_groups,
)


def reference_simhash(text: str) -> int:
    words = re.findall(
        r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text)
    )
    shingles = (
        [words[i : i + 3] for i in range(max(len(words) - 2, 1))] if words else []
    )
    hashes = [
        xxhash.xxh64_intdigest(" ".join(shingle).encode(), 42) for shingle in shingles
    ]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes)
    )


@given(st.text("abAZÉé \t\n\x0b\x0c\r\x1c\xa0", max_size=60), st.integers(1, 70))
def test_fingerprint_matches_reference_for_any_window_size(text, window_bytes):
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(simhash, "_WINDOW_BYTES", window_bytes)
        assert fingerprint(text.encode()) % 2**64 == reference_simhash(text)


def test_fingerprint_does_not_truncate_long_text():
    text = generate_text(1, 40_000) + " again" * 90_000
    assert fingerprint(text.encode()) % 2**64 == xxhash.xxh64_intdigest(
        b"again again again", 42
    )


@pytest.mark.parametrize("max_distance", [0, 2, 6])
def test_bucketing_and_tiling_preserve_connected_components(spark, max_distance):
    rng = random.Random(max_distance)
    values = {rng.getrandbits(63) for _ in range(300)}
    for base_value, num_variants in zip(sorted(values), [400, *[4] * 60]):
        cluster = [base_value]
        for _ in range(num_variants):
            flip_mask = sum({1 << rng.randrange(63) for _ in range(rng.randint(1, 3))})
            cluster.append(rng.choice(cluster[:8]) ^ flip_mask)
        values.update(cluster)
    values = sorted(values)
    distances = np.bitwise_count(np.array(values)[:, None] ^ np.array(values))
    expected_edges = [
        (values[a], values[b]) for a, b in zip(*np.nonzero(distances <= max_distance))
    ]

    df = make_df(
        spark, "fingerprint long", *[{"fingerprint": value} for value in values]
    )
    actual_edges = rows(simhash.link_fingerprints(df, max_distance, cell_rows=32))
    assert components(values, actual_edges) == components(values, expected_edges)


def test_groups_and_deduplicates_edge_case_rows(spark):
    text = generate_text(1, 3000)
    other_text = generate_text(2, 300)
    df = docs(
        spark,
        other_text,
        text.upper(),
        f"{text} plus",
        None,
        " \n",
        {"doc_id": None, "text": other_text},
        {"doc_id": 1, "text": other_text},
        {"doc_id": 2, "text": "two words"},
    )
    df = with_conflicting_columns(df, "fingerprint", "component_id", "first")
    assert rows(near_duplicate_groups(df), "doc_id", "component_id") == [
        (None, 1),
        (1, 1),
        (1, 1),
        (2, 2),
        (2, 2),
        (3, 2),
        (4, 4),
        (5, 4),
    ]
    deduplicated_df = drop_near_duplicates(df)
    assert deduplicated_df.columns == df.columns
    assert rows(deduplicated_df, "doc_id", "text") == [
        (1, other_text),
        (2, text.upper()),
        (2, "two words"),
        (4, None),
    ]


def test_empty_input_returns_no_groups(spark):
    assert rows(near_duplicate_groups(docs(spark))) == []
