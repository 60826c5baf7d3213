"""Tests comparing sketches and samples with exact results on skewed data with nulls and ties."""

import math
import random
from collections import Counter, defaultdict
from datetime import timedelta

import pytest

from tests.support import at, documents, rows, write_tables
from tonewatch.operators import estimates
from tonewatch.plans import dashboard, keywords


@pytest.fixture(scope="module")
def entries():
    rng = random.Random(7)
    words = [f"w{rank}" for rank in range(30_000)]
    weights = [1 / (rank + 1) for rank in range(30_000)]
    sampled_words = iter(rng.choices(words, weights, k=160_000))
    return [
        {
            "source": rng.choices(["reddit", "Reddit", None], [90, 0.05, 10])[0],
            "sentiment": rng.choice(["positive", "error"]),
            "timestamp": (
                None if rng.random() < 0.02 else at(days=rng.choice([0, 1, 6, 7, 20]))
            ),
            "user_id": rng.choice(
                ["bot", "", "deleted", None, *[f"u{rng.randrange(9000)}"] * 8]
            ),
            "confidence": rng.choice([0.0, 1.0, rng.random(), rng.random()]),
            "text": "The " + " ".join(next(sampled_words) for _ in range(8)),
        }
        for _ in range(20_000)
    ]


@pytest.fixture(scope="module")
def store(spark, entries):
    return documents(spark, *entries).repartition(7).cache()


@pytest.fixture(scope="module")
def data(store, stop_words, tmp_path_factory):
    data_dir = tmp_path_factory.mktemp("data")
    return write_tables(data_dir, scored_archive=store, stop_words=stop_words)


def group_by_stratum(entries) -> dict[tuple, list[tuple[int, dict]]]:
    strata = defaultdict(list)
    for doc_no, entry in enumerate(entries, start=1):
        strata[entry["source"], entry["sentiment"]].append((doc_no, entry))
    return strata


def test_author_reach_is_within_five_percent(spark, data, store, entries):
    authors = defaultdict(list)
    for entry in entries:
        if entry["timestamp"] and entry["user_id"] not in (None, "deleted"):
            key = entry["source"], entry["sentiment"], entry["timestamp"].date()
            authors[key].append(entry["user_id"])

    def expected(source, sentiment, last_day, days):
        keys = [
            (source, sentiment, last_day - timedelta(days=offset))
            for offset in range(days)
        ]
        distinct_authors = {author for key in keys for author in authors.get(key, [])}
        return pytest.approx(len(distinct_authors), rel=0.05, abs=2)

    reach = rows(dashboard.approx_author_reach(spark, data))
    assert {tuple(row[:3]) for row in reach} == set(authors)
    for *key, docs, daily, weekly in reach:
        assert (docs, daily, weekly) == (
            len(authors[tuple(key)]),
            expected(*key, 1),
            expected(*key, 7),
        )

    date_range = at(days=1).date(), at(days=20).date()
    sketches_df = estimates.daily_author_sketches(store)
    for *key, estimate in rows(
        estimates.author_reach_between(sketches_df, *date_range)
    ):
        assert estimate == expected(*key, date_range[1], 20)


def test_quantile_rank_error_is_within_one_percent(spark, data, entries):
    strata = group_by_stratum(entries)
    quantiles = rows(dashboard.approx_confidence_quantiles(spark, data))
    assert len(quantiles) == len(strata) * len(estimates.CONFIDENCE_PERCENTILES)
    for source, sentiment, percentile, docs, estimate in quantiles:
        values = sorted(entry["confidence"] for _, entry in strata[source, sentiment])
        ranks = [
            rank for rank, value in enumerate(values, start=1) if value == estimate
        ]
        assert docs == len(values)
        assert (
            min(abs(rank - percentile * docs / 100) for rank in ranks) <= docs / 100 + 1
        )


def test_frequent_keywords_are_within_error_bounds(spark, data, entries):
    counts = Counter(word for entry in entries for word in entry["text"].split()[1:])
    total = counts.total()
    frequent_keywords = rows(keywords.approx_frequent_keywords(spark, data))
    assert {word for word, count in counts.items() if count >= 0.002 * total} <= {
        w for w, *_ in frequent_keywords
    }
    for keyword, estimate, reported_total in frequent_keywords:
        assert reported_total == total
        assert counts[keyword] >= 0.0015 * total
        assert abs(estimate - counts[keyword]) <= 0.00025 * total


def test_stratified_sample_is_uniform_and_independent_of_partitioning(
    spark, data, store, entries
):
    columns = "source", "sentiment", "doc_no", "stratum_docs", "weight"
    sample = rows(dashboard.review_sample(spark, data), *columns)
    assert sample == rows(
        estimates.stratified_sample(store.orderBy("text"), columns[:2]), *columns
    )

    relative_ranks = []
    for key, members in group_by_stratum(entries).items():
        doc_nos = [doc_no for doc_no, _ in members]
        sampled = [row[2:] for row in sample if row[:2] == key]
        sample_size = min(len(doc_nos), 25)
        assert len({doc_no for doc_no, *_ in sampled}) == len(sampled) == sample_size
        assert {row[1:] for row in sampled} == {
            (len(doc_nos), len(doc_nos) / sample_size)
        }
        relative_ranks += [
            (doc_nos.index(doc_no) + 0.5) / len(doc_nos) for doc_no, *_ in sampled
        ]
    mean = sum(relative_ranks) / len(relative_ranks)
    assert abs(mean - 0.5) <= 1.2 / math.sqrt(len(relative_ranks))
