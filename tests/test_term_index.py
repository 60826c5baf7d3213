"""Tests that the term index bounds the number of entries per task, regardless of index size."""

import re
from itertools import pairwise

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import input_file_name

from tests.support import documents, make_df, physical_plan, rows
from tonewatch import schemas
from tonewatch.jobs import term_index
from tonewatch.jobs.erasure import erase_results
from tonewatch.jobs.term_index import TermIndex
from tonewatch.sources.batch_table import BatchTable

ENTRIES_PER_TASK = 200
MODES = ("and", "or")


@pytest.fixture
def index(spark, tmp_path, monkeypatch):
    """Index 2,000 documents (4,000 entries), each with one token shared by all and one by 20."""
    monkeypatch.setattr(term_index, "ENTRIES_PER_TASK", ENTRIES_PER_TASK, raising=False)
    texts = spark.range(2000).selectExpr(
        "id AS doc_no", "'all w' || id % 100 || ' all' AS text"
    )
    index = TermIndex(spark, str(tmp_path))
    index.add(texts.join(documents(spark, {}).drop("doc_no", "text")), "all")
    return index


def max_entries_per_file(index: TermIndex) -> int:
    return max(
        count for _, count in rows(index.entries().groupBy(input_file_name()).count())
    )


def test_file_token_ranges_are_computed_without_sorting_all_entries(index):
    ranges = index._ranges_of(index.postings.batch("all"))
    plan_tree = physical_plan(ranges).split("\n\n")[0]
    assert "HashAggregate" in plan_tree.rpartition("Sort")[2]
    token_bounds = rows(ranges, "first_token", "last_token")
    assert (token_bounds[0][0], max(last for _, last in token_bounds)) == ("all", "w99")


def test_large_load_is_sorted_in_more_partitions_than_session_default(index):
    assert max_entries_per_file(index) <= 2 * ENTRIES_PER_TASK
    token_stats = rows(index.dictionary(), "token", "docs", "occurrences")
    assert token_stats == sorted(
        [("all", 2000, 4000), *[(f"w{n}", 20, 20) for n in range(100)]]
    )


def test_search_reads_only_bounded_files_with_matching_token_ranges(spark, index):
    scanned_entries = spark.read.parquet(*index.lookup(["w7"]).inputFiles())
    assert 20 <= scanned_entries.count() <= 4 * ENTRIES_PER_TASK
    hits = rows(index.search("W7 all", "all"), "doc_no", "matched", "occurrences")
    assert hits == [(n, 2, 3) for n in range(7, 2000, 100)]


def doc_shuffle_partition_counts(df) -> list[int]:
    return [
        int(n)
        for n in re.findall(r"hashpartitioning\(doc_no#\w+, (\d+)\)", physical_plan(df))
    ]


def test_shuffle_partitions_scale_with_hit_count(spark, index):
    searches = [
        {"search_name": mode, "query": "all w7", "match_mode": mode} for mode in MODES
    ]
    hits = index.saved_search_hits(make_df(spark, schemas.SAVED_SEARCH, *searches))
    assert (
        max(doc_shuffle_partition_counts(hits), default=0) * ENTRIES_PER_TASK
        >= 2 * 2020
    )
    totals = hits.groupBy("search_name").agg(F.count("*"), F.sum("occurrences"))
    assert rows(totals) == [("and", 20, 60), ("or", 2000, 4020)]


@pytest.mark.parametrize("broadcast_rows", [0, 1000])
def test_remove_rewrites_index_in_bounded_partitions(
    spark, index, monkeypatch, broadcast_rows
):
    monkeypatch.setattr(term_index, "MAX_BROADCAST_ROWS", broadcast_rows, raising=False)
    index.remove(spark.range(100).toDF("doc_no"))
    assert max_entries_per_file(index) <= 2 * ENTRIES_PER_TASK
    token_counts = index.tokens_per_document()
    assert doc_shuffle_partition_counts(token_counts) == [3800 // ENTRIES_PER_TASK]
    assert rows(token_counts) == [(n, 2) for n in range(100, 2000)]


def assert_files_are_sorted_ranges(index: TermIndex) -> None:
    tables = [pq.read_table(file).to_pydict() for file in index.entries().inputFiles()]
    runs = sorted(list(zip(table["token"], table["doc_no"])) for table in tables)
    assert all(a <= b for a, b in pairwise(entry for run in runs for entry in run))


@pytest.mark.parametrize("broadcast_rows", [0, 1000])
def test_remove_from_single_load_preserves_token_ranges(
    spark, index, monkeypatch, broadcast_rows
):
    monkeypatch.setattr(term_index, "MAX_BROADCAST_ROWS", broadcast_rows)
    plans = []
    original_replace = index.postings.replace
    original_conf = spark.conf.getAll

    def explain_and_replace(remaining_entries):
        plans.append(physical_plan(remaining_entries))
        original_replace(remaining_entries)

    monkeypatch.setattr(index.postings, "replace", explain_and_replace)
    index.remove(spark.range(0, 2000, 3).toDF("doc_no"))
    assert "rangepartitioning" not in plans[0] and ("Sort" in plans[0]) == (
        not broadcast_rows
    )
    post_join_plan = plans[0].partition("Join")[0]
    assert post_join_plan.count("Exchange") == (0 if broadcast_rows else 1)
    assert_files_are_sorted_ranges(index)
    assert rows(index.search("w7"), "doc_no") == [
        (n,) for n in range(7, 2000, 100) if n % 3
    ]
    assert spark.conf.getAll == original_conf


def test_entry_count_does_not_require_rescan(spark, index, tmp_path, monkeypatch):
    index.remove(spark.range(100).toDF("doc_no"))
    with monkeypatch.context() as patch:
        patch.setattr(
            type(index.entries()), "count", lambda _: pytest.fail("read again")
        )
        index.add(documents(spark, {"text": "one more"}), "later")
        assert doc_shuffle_partition_counts(index.tokens_per_document()) == [20]
    assert doc_shuffle_partition_counts(
        TermIndex(spark, str(tmp_path)).tokens_per_document()
    ) == [20]


@pytest.mark.parametrize("broadcast_rows", [0, 1000])
def test_erases_edge_case_rows_until_index_is_empty(
    spark, tmp_path, monkeypatch, broadcast_rows
):
    monkeypatch.setattr(term_index, "MAX_BROADCAST_ROWS", broadcast_rows)
    results = BatchTable(spark, str(tmp_path / "results"), schemas.DOCUMENT)
    index = TermIndex(spark, str(tmp_path / "terms"))
    duplicate = {"doc_no": 7, "id": "a", "text": "x y x", "user_id": "lee"}
    docs = [
        {"text": None},
        {"text": "x", "user_id": "kim"},
        {"text": "z", "user_id": "ann"},
    ]
    for load, load_docs in {
        "empty": [],
        "odd": [*docs, duplicate, duplicate, {"id": "a"}],
    }.items():
        results.append(documents(spark, *load_docs), load)
        index.add(results.read_load(load), load)
    for author, expected_counts, expected_token_counts in [
        ("kim", (1, 5), [(3, 1), (7, 4)]),
        ("ann", (1, 4), [(7, 4)]),
        ("lee", (3, 1), []),
    ]:
        report = erase_results(results, index, authors=[author])
        assert (report.erased, report.kept) == expected_counts
        assert rows(index.tokens_per_document()) == expected_token_counts
    assert index.add(results.scan([]), "nothing")


def test_many_shuffle_partitions_are_not_coalesced_into_oversized_tasks(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(term_index, "ENTRIES_PER_TASK", ENTRIES_PER_TASK)
    session = spark.newSession()
    session.conf.set("spark.sql.shuffle.partitions", "200")
    texts = session.range(2000).selectExpr(
        "id AS doc_no", "'all w' || id % 100 AS text"
    )
    index = TermIndex(session, str(tmp_path))
    index.add(texts.join(documents(session, {}).drop("doc_no", "text")), "all")
    assert max_entries_per_file(index) <= 2 * ENTRIES_PER_TASK
    assert rows(index.search("w7"), "doc_no") == [(n,) for n in range(7, 2000, 100)]


def test_large_hit_set_joins_documents_in_bounded_partitions(index, monkeypatch):
    monkeypatch.setattr(term_index, "MAX_BROADCAST_HITS", 100, raising=False)
    hits = index.search("all w7")
    assert "SortMergeJoin" in physical_plan(hits)
    assert max(doc_shuffle_partition_counts(hits)) * ENTRIES_PER_TASK >= 2000 + 2020
    assert rows(hits, "doc_no", "has_all") == [(n, n % 100 == 7) for n in range(2000)]
    assert rows(index.fuzzy_search("alll"), "doc_no") == [(n,) for n in range(2000)]
    assert "SortMergeJoin" not in physical_plan(index.search("w7"))
