"""Tests for result table catalog registration, bucketing and point lookups."""

import pytest
from pyspark.sql.functions import col, lit

from tests.support import (
    at,
    documents,
    make_log_records,
    plan_nodes,
    rows,
    session_settings,
)
from tonewatch import schemas
from tonewatch.jobs.erasure import erase_results
from tonewatch.jobs.store import CurrentResults, InsertOnlyResults, compact_by_week
from tonewatch.jobs.term_index import TermIndex
from tonewatch.sources import files
from tonewatch.sources.batch_table import BatchTable
from tonewatch.sources.keyed_table import read_current_rows
from tonewatch.sources.result_table import ResultTable
from tonewatch.workspace import materialize_bucketed


def make_documents_by_authors(spark, first_doc_no: int, *authors: str):
    records = [
        {
            "doc_no": n,
            "id": f"m{n}",
            "user_id": author,
            "timestamp": at(days=4 * n),
            "text": author,
        }
        for n, author in enumerate(authors, first_doc_no)
    ]
    return documents(spark, *records)


def test_catalog_view_reflects_changes_from_any_writer(spark, tmp_path):
    path = str(tmp_path / "it's 100% named")
    table = ResultTable(spark, path, schemas.DOCUMENT, "lifecycle")
    reader_session = spark.newSession()

    def read_view_doc_nos() -> list[int]:
        assert rows(reader_session.table("lifecycle")) == rows(table.read())
        return [doc_no for (doc_no,) in rows(spark.sql("SELECT doc_no FROM lifecycle"))]

    assert read_view_doc_nos() == []
    table.append(make_documents_by_authors(spark, 1, "kim", "lee"), "a")
    table.append(
        make_documents_by_authors(spark, 3, "kim").withColumn("timestamp", lit(None)),
        "b",
    )
    assert read_view_doc_nos() == [1, 2, 3]
    compact_by_week(ResultTable(spark, path))
    assert read_view_doc_nos() == [1, 2, 3]
    table.append(make_documents_by_authors(spark, 4, "lee"), "c")
    assert read_view_doc_nos() == [1, 2, 3, 4]
    erase_results(ResultTable(spark, path), None, authors=["kim"])
    assert read_view_doc_nos() == [2, 4]
    table.purge()
    assert not table.batches() and not table.append(
        make_documents_by_authors(spark, 1, "kim", "lee"), "a"
    )
    assert table.append(
        make_documents_by_authors(spark, 5, "ash"), "d"
    ) and read_view_doc_nos() == [2, 4, 5]
    assert len(spark.catalog.listTables(pattern="lifecycle*")) == 2


def test_opening_table_restores_view_after_crash_or_catalog_loss(spark, tmp_path):
    ResultTable(spark, str(tmp_path), schemas.DOCUMENT, "default.reopened")
    unregistered_table = BatchTable(spark, str(tmp_path))
    for invalidate_view, doc_nos in (
        (
            lambda: unregistered_table.append(
                make_documents_by_authors(spark, 1, "kim"), "a"
            ),
            [(1,)],
        ),
        (
            lambda: unregistered_table.replace(
                make_documents_by_authors(spark, 2, "lee")
            ),
            [(2,)],
        ),
        (lambda: spark.sql("DROP VIEW reopened"), [(2,)]),
    ):
        invalidate_view()
        ResultTable(spark, str(tmp_path))
        assert rows(spark.table("reopened"), "doc_no") == doc_nos


def test_rejects_conflicting_or_invalid_table_name(spark, tmp_path):
    ResultTable(spark, str(tmp_path / "first"), schemas.DOCUMENT, "taken")
    for name, expected_error in (
        ("taken", "another table"),
        ("x; DROP TABLE y", "table name"),
    ):
        with pytest.raises(ValueError, match=expected_error):
            ResultTable(spark, str(tmp_path / "second"), schemas.DOCUMENT, name)
    assert ResultTable(spark, str(tmp_path / "second")).names == []


def test_failed_append_can_be_retried_after_compaction(spark, tmp_path, monkeypatch):
    table = ResultTable(spark, str(tmp_path), schemas.DOCUMENT)
    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr(files, "move_into_place", lambda *_: 1 / 0)
        table.append(make_documents_by_authors(spark, 1, "kim"), "crashed")
    table.append(make_documents_by_authors(spark, 2, "lee"), "next")
    compact_by_week(table)
    assert (
        table.append(make_documents_by_authors(spark, 1, "kim"), "crashed")
        and table.read().count() == 2
    )


def test_term_index_catch_up_excludes_erased_rows(spark, tmp_path):
    path = str(tmp_path / "results")
    table = ResultTable(spark, path, schemas.DOCUMENT)
    index = TermIndex(spark, f"{path}-words")
    table.append(make_documents_by_authors(spark, 1, "lee"), "indexed")
    index.catch_up(table)
    table.append(make_documents_by_authors(spark, 2, "kim", "lee"), "waiting")
    erase_results(ResultTable(spark, path), index, authors=["kim"])
    table.append(make_documents_by_authors(spark, 4, "lee"), "later")
    for _ in range(2):
        index.catch_up(table)
        assert rows(index.entries(), "token", "doc_no") == [
            ("lee", 1),
            ("lee", 3),
            ("lee", 4),
        ]


def shuffles_stored_rows(df) -> bool:
    """Return whether any Exchange in the physical plan has a file scan in its subtree."""
    assert any(node.nodeName().startswith("Scan parquet") for node in plan_nodes(df))
    exchanges = [node for node in plan_nodes(df) if "Exchange" in node.nodeName()]
    return any("FileScan" in exchange.treeString() for exchange in exchanges)


@pytest.mark.parametrize("buckets", [3, 11])
def test_merge_shuffles_only_incoming_changes(spark, lexicon, tmp_path, buckets):
    store = CurrentResults(spark, str(tmp_path), buckets)
    store.start_from(make_documents_by_authors(spark, 1, *["kim"] * 40))
    store.table.compact()
    store.merge(make_log_records(spark, {"id": "m2"}, {"id": "new"}), lexicon, "first")
    reopened = CurrentResults(spark, str(tmp_path))
    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        log_df = make_log_records(spark, {"id": "m7"}, {"id": "new"}, {"id": "newer"})
        changes_df = reopened.changes(log_df, lexicon)
        assert not shuffles_stored_rows(changes_df) and not shuffles_stored_rows(
            reopened.read()
        )
        assert rows(changes_df, "id", "action") == [
            ("m7", "updated"),
            ("new", "updated"),
            ("newer", "inserted"),
        ]
    assert rows(read_current_rows(spark, str(tmp_path)).groupBy("action").count()) == [
        ("inserted", 1),
        ("kept", 39),
        ("updated", 1),
    ]


def test_finding_unseen_messages_shuffles_only_log_records(spark, lexicon, tmp_path):
    store = InsertOnlyResults(spark, str(tmp_path), buckets=5)
    store.know(make_documents_by_authors(spark, 1, *["kim"] * 40), "archive")
    store.score_unseen(make_log_records(spark, {"id": "new"}), lexicon, "first")
    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        unseen_df = store.unseen(
            make_log_records(spark, {"id": "m7"}, {"id": "new"}, {"id": "newer"})
        )
        assert not shuffles_stored_rows(unseen_df) and rows(unseen_df, "id") == [
            ("newer",)
        ]
        unbucketed_df = BatchTable(spark, store.archived.path).read()
        assert shuffles_stored_rows(unseen_df.join(unbucketed_df, "id", "left_anti"))


def test_bucketed_scratch_table_is_not_shuffled_in_join(spark):
    bucketed_df = materialize_bucketed(
        spark.range(100).repartition(3, "id"), "id", 3, "numbers"
    )
    joined_df = bucketed_df.join(spark.range(90, 200).hint("merge"), "id")
    assert not shuffles_stored_rows(joined_df) and joined_df.count() == 10
    assert spark.catalog.listTables(pattern="scratch*") == []


def test_opening_unbucketed_table_as_bucketed_raises(spark, tmp_path):
    ResultTable(spark, str(tmp_path), schemas.DOCUMENT).append(
        make_documents_by_authors(spark, 1, "kim"), "a"
    )
    with pytest.raises(ValueError, match="not in buckets"):
        ResultTable(spark, str(tmp_path), buckets=4)


def test_lookup_scans_small_fraction_of_rows(spark, tmp_path):
    def count_returned_and_scanned(df) -> tuple[int, int]:
        num_returned = len(df.collect())
        scans = [
            node
            for node in plan_nodes(df)
            if node.nodeName().startswith("Scan parquet")
        ]
        return num_returned, sum(
            scan.metrics().apply("numOutputRows").value() for scan in scans
        )

    # IDs and authors are unsorted, and one hot author accounts for a third of the rows.
    num_rows = 400_000
    source_df = spark.range(num_rows, numPartitions=40).selectExpr(
        "id AS doc_no",
        "md5(string(id)) AS id",
        "IF(id % 3 = 0, 'bot', md5(string(id % 200003))) AS user_id",
    )
    table = ResultTable(spark, str(tmp_path / "results"), source_df.schema)
    table.append(source_df, "all")
    [(message_id, user_id)] = rows(source_df.filter("doc_no = 2"), "id", "user_id")
    for field, value, expected in (
        ("id", message_id, 1),
        ("user_id", user_id, 2),
        ("id", "8", 0),
    ):
        num_returned, num_scanned = count_returned_and_scanned(
            table.lookup(field, value)
        )
        assert num_returned == expected and num_scanned <= num_rows / 20
    assert count_returned_and_scanned(table.lookup("user_id", "8")) == (0, 0)
    assert table.lookup("user_id", "bot", "Bot", None).count() == 133_334
    assert rows(table.lookup("id", None)) == []
    with pytest.raises(ValueError, match="Lookups are by"):
        table.lookup("text", "x")

    source_df.write.parquet(str(tmp_path / "plain"))
    baseline_df = spark.read.parquet(str(tmp_path / "plain")).filter(
        col("id") == message_id
    )
    assert count_returned_and_scanned(baseline_df) == (1, num_rows)
