"""Tests for search and keyword operators, covering edge cases and physical plans."""

import random

import pytest

from tests.support import at, get_data_dir, documents, make_df, physical_plan, rows
from tonewatch import schemas
from tonewatch.operators import search
from tonewatch.plans import all_plans


def texts(spark, *values):
    return documents(spark, *[{"text": value} for value in values])


def topics(spark, *queries):
    return make_df(spark, schemas.TOPIC, *[{"query": query} for query in queries])


def test_filters_are_optional_and_ranges_are_half_open(spark):
    docs_df = documents(
        spark, {"timestamp": at()}, {"timestamp": at(days=1)}, {"source": "Reddit"}
    )
    assert search.filter_results(docs_df).count() == 3
    assert rows(
        search.filter_results(docs_df, time_range=(at(), at(days=1))), "doc_no"
    ) == [(1,)]
    assert rows(search.filter_results(docs_df, {"source": ["Reddit"]}), "doc_no") == [
        (3,)
    ]
    assert search.filter_results(docs_df, confidence_range=(None, 0.5)).count() == 0


def test_text_search_matches_whole_tokens(spark):
    docs_df = texts(
        spark, "#Battery", "batteries, charger's", "charger CHARGER battery", ""
    )
    assert rows(search.match_text(docs_df, "battery Charger"), "doc_no", "matched") == [
        (1, 1),
        (3, 2),
    ]
    assert rows(search.match_text(docs_df, "battery Charger", "all"), "doc_no") == [
        (3,)
    ]
    assert rows(search.match_text(docs_df, "--", "all")) == []


def test_document_matches_topic_once_regardless_of_word_order(spark):
    docs_df = texts(spark, "change change climate", "climate", None)
    topics_df = topics(
        spark, "Climate  CHANGE", "change climate change", "???", "climate"
    )
    assert rows(search.match_topics(docs_df, topics_df), "doc_no", "query") == [
        (1, "Climate  CHANGE"),
        (1, "change climate change"),
        (1, "climate"),
        (2, "climate"),
    ]


def test_phrase_counts_include_overlapping_matches(spark):
    docs_df = texts(spark, "ha, ha HA!", "ha and ha")
    counts_df = search.phrase_counts(
        docs_df, topics(spark, "ha ha", "...", "ha ha ha ha")
    )
    assert rows(counts_df, "query", "docs", "occurrences") == [
        ("...", 0, 0),
        ("ha ha", 1, 2),
        ("ha ha ha ha", 0, 0),
    ]


def explain_named_plan(spark, name: str) -> str:
    return physical_plan(all_plans()[name](spark, get_data_dir("sf0.001")))


def test_filter_predicates_are_pushed_down_to_scan(spark):
    plan = explain_named_plan(spark, "filter_results")
    for predicate in (
        "In(source",
        "EqualTo(sentiment",
        "LessThan(timestamp",
        "LessThan(confidence",
    ):
        assert predicate in plan
    assert "Exchange" not in plan


def test_source_breakdown_prunes_text_column(spark):
    assert "text" not in explain_named_plan(spark, "source_breakdown")


@pytest.mark.parametrize("name", ["match_topics", "saved_search_hits", "phrase_search"])
def test_search_uses_broadcast_hash_join_and_tokenizes_once(spark, name):
    plan = explain_named_plan(spark, name)
    assert "BroadcastHashJoin" in plan
    assert "NestedLoop" not in plan and "Cartesian" not in plan
    assert plan.count("regexp_extract_all(coalesce(lower(text") == 1


@pytest.mark.parametrize(
    "name", ["review_sample", "batch_preview", "community_sentiment"]
)
def test_group_limits_apply_before_shuffle(spark, name):
    assert ", Partial" in explain_named_plan(spark, name)
