"""Tests for source mixing: target sizes, scheduling and output documents."""

import random
from bisect import bisect_right
from collections import Counter
from itertools import accumulate

import pytest

from tests.llm.corpus import docs, with_conflicting_columns
from tests.support import make_df, physical_plan, rows
from tonewatch.llm.mixing import mix_sources, apply_mix


def make_docs_with_sizes(source: str | None, *sizes: int) -> list[dict]:
    return [
        {"source": source, "text": " ".join(map(str, range(size)))} for size in sizes
    ]


@pytest.fixture(scope="module")
def corpus(spark):
    rng = random.Random(1)
    doc_counts = {"hot": 300, "Zed": 10, "mid": 80, None: 60}
    records = [
        doc
        for source, n in doc_counts.items()
        for doc in make_docs_with_sizes(source, *rng.choices(range(90), k=n))
    ]
    return docs(spark, *records)


@pytest.fixture(scope="module")
def mix(corpus):
    return mix_sources(corpus, (3, 1, 2), budget=1.0, block_words=16)


def test_redistributes_excess_budget_from_capped_sources(spark):
    docs_df = docs(
        spark,
        *make_docs_with_sizes("a", 10),
        *make_docs_with_sizes("b", 500, 300),
        *make_docs_with_sizes("c", 100),
        *make_docs_with_sizes(None, 290),
    )
    usage_df = mix_sources(docs_df, (3, 1, 2), budget=1.25).usage()
    # Of the 1500-word budget, sources a and c are capped at 20 and 200. The null source is then
    # allocated 960 but capped at 580.
    assert sorted(set(rows(usage_df, "source_size", "target"))) == [
        (10, 20.0),
        (100, 200.0),
        (290, 580.0),
        (800, 700.0),
    ]
    assert rows(usage_df.groupBy("source").sum("taken")) == [
        (None, 580),
        ("a", 20),
        ("b", 700),
        ("c", 200),
    ]


def test_sources_meet_targets_within_document_repeat_limit(mix):
    usage_df = mix.usage()
    for _, target, sampled_words in rows(
        usage_df.groupBy("source", "target").sum("taken")
    ):
        assert abs(sampled_words - target) <= 0.5
    assert usage_df.filter("taken > 2 * size").count() == 0 and usage_df.count() == 450
    assert "Python" not in physical_plan(usage_df) and "Cartesian" not in physical_plan(
        usage_df
    )


def test_schedule_has_uniform_blocks_and_proportional_windows(mix):
    slots = rows(mix.segments.groupBy("slot", "source_no").sum("words"))
    assert len({slot for slot, *_ in slots}) == len(slots)
    assert sum(word_count != 16 for *_, word_count in slots) <= 4
    total_counts = Counter(source for _, source, _ in slots)
    for start in range(0, len(slots) - 120, 37):
        window_counts = Counter(source for _, source, _ in slots[start : start + 100])
        assert all(
            abs(window_counts[s] - 100 * n / len(slots)) <= 3
            for s, n in total_counts.items()
        )


def test_schedule_matches_golden_ratio_sequence(corpus, mix):
    block_counts = [
        -(-round(target) // 16)
        for _, target in rows(mix.sources, "source_no", "target")
    ]
    boundaries = list(accumulate(block_counts))
    remaining = list(block_counts)
    expected = []
    for slot in range(2 * sum(block_counts)):
        source_no = bisect_right(
            boundaries, (slot + 1) * (5**0.5 - 1) / 2 % 1 * sum(block_counts)
        )
        remaining[source_no] -= 1
        expected += [(slot, source_no)] * (remaining[source_no] >= 0)
    assert sorted(set(rows(mix.segments, "slot", "source_no"))) == expected

    source_names = dict(rows(mix.sources, "source_no", "source"))
    source_by_slot = dict(expected)
    assignments = rows(
        apply_mix(corpus, mix, with_places=True), "doc_id", "slot", "source"
    )
    assert all(
        source_names[source_by_slot[slot]] == source for _, slot, source in assignments
    )
    assert assignments == rows(
        mix.usage().selectExpr("doc_id", "explode(slots)", "source")
    )


def test_mix_is_deterministic_regardless_of_partitioning(corpus, mix):
    repartitioned_mix = mix_sources(
        corpus.repartition(5), (3, 1, 2), budget=1.0, block_words=16
    )
    columns = "slot", "offset", "key.doc_id", "epoch", "first_word", "words"
    assert rows(repartitioned_mix.segments, *columns) == rows(mix.segments, *columns)


def test_mixed_documents_contain_exactly_the_sampled_words(corpus, mix):
    word_counts = Counter()
    for doc_id, text in rows(apply_mix(corpus, mix), "doc_id", "text"):
        assert text.split() == [str(i) for i in range(len(text.split()))]
        word_counts[doc_id] += len(text.split())
    assert word_counts == dict(rows(mix.usage().filter("taken > 0"), "doc_id", "taken"))


def test_mix_with_weights_table_handles_edge_cases(spark):
    duplicate_doc = {"doc_id": 9, "text": "one\ttwo\xa0words\n", "source": "a"}
    docs_df = docs(
        spark,
        None,
        {"text": "", "source": "a"},
        *make_docs_with_sizes("a", 50_000),
        *make_docs_with_sizes("unlisted", 4),
        duplicate_doc,
        duplicate_doc,
        {"doc_id": None, "text": "x", "source": "a"},
    )
    docs_df = with_conflicting_columns(docs_df, "weight", "words", "place", "source_no")
    weights_df = make_df(
        spark, "source string, weight double", {"source": "a", "weight": 1.0}
    )
    mix = mix_sources(docs_df, weights_df, budget=5)
    assert rows(mix.usage(), "doc_id", "size", "taken") == [
        (None, 1, 2),
        (1, 0, 0),
        (2, 0, 0),
        (3, 50_000, 100_000),
        (4, 4, 0),
        (9, 2, 4),
    ]
    mixed_df = apply_mix(docs_df, mix)
    assert mixed_df.columns == docs_df.columns
    assert rows(mixed_df, "doc_id") == [(None,), (None,), (3,), (3,), (9,), (9,)]


@pytest.mark.parametrize("texts", [[], [None, ""]], ids=["no rows", "no words"])
def test_corpus_without_words_has_zero_usage(spark, texts):
    usage_df = mix_sources(docs(spark, *texts), (3, 1, 2)).usage()
    assert rows(usage_df, "target", "taken") == [(0.0, 0)] * len(texts)
