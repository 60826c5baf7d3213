"""Tests for stored tables and the batch jobs that maintain them."""

from datetime import date

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col, expr, length

from tests.support import (
    at,
    get_data_dir,
    documents,
    make_df,
    make_log_records,
    physical_plan,
    record,
    rows,
)
from tonewatch import schemas
from tonewatch.jobs.backfill import DailyResults
from tonewatch.jobs.erasure import erase_results
from tonewatch.jobs.export import IndexTarget, export_results
from tonewatch.jobs.rejects import ReplayReport, replay_rejects
from tonewatch.jobs.store import (
    CurrentResults,
    DailyRollup,
    InsertOnlyResults,
    compact_by_week,
)
from tonewatch.jobs.summaries import refresh_dashboard
from tonewatch.jobs.term_index import TermIndex
from tonewatch.operators.results import score_records
from tonewatch.sources import files
from tonewatch.sources.batch_table import BatchTable
from tonewatch.sources.keyed_table import KeyedTable, read_current_rows
from tonewatch.sources.result_catalog import ensure_result_table, load_documents
from tonewatch.sources.search_index import FIELD_TYPES, FolderIndex, connector
from tonewatch.sources.tables import read_table, repartition_scan
from tonewatch.streaming.scoring import ResultStore, store_batch


def numbers(spark, *values):
    return make_df(spark, "n bigint", *[{"n": value} for value in values])


def test_append_is_idempotent_and_reopening_preserves_table(spark, tmp_path):
    table = BatchTable(spark, str(tmp_path), "n bigint")
    assert rows(table.read()) == []
    assert table.append(numbers(spark, 1, 1), "a") and table.append(
        numbers(spark, 2), "b"
    )
    assert not table.append(numbers(spark, 3), "a")

    assert rows(BatchTable(spark, str(tmp_path), "n bigint").read()) == [
        (1,),
        (1,),
        (2,),
    ]
    assert rows(spark.read.parquet(str(tmp_path)), "n") == [(1,), (1,), (2,)]
    with pytest.raises(ValueError, match="holds"):
        BatchTable(spark, str(tmp_path), "n string")
    with pytest.raises(ValueError, match="load name"):
        table.append(numbers(spark, 4), "../elsewhere")


def test_failed_write_leaves_no_rows_and_can_be_retried(spark, tmp_path):
    table = BatchTable(spark, str(tmp_path), "n bigint")
    failing = spark.range(8, numPartitions=8).selectExpr(
        "IF(id = 7, raise_error('lost'), id) AS n"
    )
    with pytest.raises(Exception, match="lost"):
        table.append(failing, "a")
    assert rows(table.read()) == []
    assert table.append(numbers(spark, 1), "a")


def test_compaction_preserves_rows_and_reduces_file_count(spark, tmp_path):
    table = BatchTable(spark, str(tmp_path), schemas.DOCUMENT)
    for load in "abc":
        table.append(
            documents(spark, {"timestamp": at()}, {"timestamp": at(days=7)}, {}), load
        )
    before = rows(table.read())

    first = compact_by_week(table)
    second = compact_by_week(table)
    assert (first.rows, first.files_after, second.files_after) == (9, 3, 3)
    assert first.files_before > first.files_after
    assert rows(table.read()) == before
    assert len(table.superseded()) == 4
    assert table.read(col("week") == date(2024, 2, 19)).count() == 3

    assert not table.append(documents(spark, {}), "a")
    assert table.append(documents(spark, {}), "d")
    assert table.read().count() == 10


def test_append_during_compaction_is_not_lost_or_duplicated(
    spark, tmp_path, monkeypatch
):
    table = BatchTable(spark, str(tmp_path), "n bigint")
    table.append(numbers(spark, 1), "before")
    original_stage = table._stage

    def stage_with_concurrent_append(*args):
        BatchTable(spark, str(tmp_path)).append(numbers(spark, 2), "meanwhile")
        return original_stage(*args)

    monkeypatch.setattr(table, "_stage", stage_with_concurrent_append)
    assert table.compact().rows == 1
    assert rows(table.read()) == [(1,), (2,)]


def test_batch_appended_during_listing_is_not_superseded(spark, tmp_path, monkeypatch):
    table = BatchTable(spark, str(tmp_path), "n bigint")
    original_current = table.current

    def list_with_concurrent_append():
        listing = original_current()
        BatchTable(spark, str(tmp_path)).append(numbers(spark, 1), "meanwhile")
        return listing

    monkeypatch.setattr(table, "current", list_with_concurrent_append)
    assert table.superseded() == []


def test_upsert_updates_inserts_and_deletes_across_snapshots(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path), "key string, n int", ["key"])
    expected = {}
    loads = [
        {"a": 1, None: 1, "c": 1},
        {"a": None, "b": 2},
        {None: 3, "c": -1},
        {"b": -1},
        {"c": 5},
    ]
    for load_no, changes in enumerate(loads):
        entries = [{"key": key, "n": n} for key, n in changes.items()]
        df = make_df(spark, "key string, n int", *entries)
        table.upsert(df, f"load-{load_no}", deleted=expr("n <=> -1"))
        if load_no % 2:
            table.compact()
        expected = {key: n for key, n in {**expected, **changes}.items() if n != -1}
        assert dict(rows(table.read())) == expected
    assert dict(rows(read_current_rows(spark, str(tmp_path)))) == expected
    assert rows(table.read().filter("key IS NULL")) == [(None, 3)]
    assert table.versions.read().count() == 3


def test_repartitions_only_large_scans_with_few_splits(spark):
    tiny = read_table(spark, get_data_dir("sf0.001"), "stream_records")
    one_split = read_table(spark, get_data_dir("sf0.1"), "stream_records")
    many_splits = spark.range(10**9, numPartitions=64)
    assert (
        repartition_scan(tiny) is tiny and repartition_scan(many_splits) is many_splits
    )
    assert repartition_scan(one_split).rdd.getNumPartitions() == min(
        spark.sparkContext.defaultParallelism, 8
    )


def test_catalog_table_is_created_only_once(spark, tmp_path):
    assert ensure_result_table(spark, "named_results", str(tmp_path / "results"))
    load_documents(documents(spark, {"id": "a"}, {"id": None}), "named_results")
    assert not ensure_result_table(spark, "named_results", str(tmp_path / "other"))
    assert rows(spark.sql("SELECT doc_no, id FROM named_results")) == [
        (1, "a"),
        (2, None),
    ]


def test_backfill_overwrites_only_days_in_range(spark, lexicon, tmp_path):
    def make_log(*records):
        return make_df(spark, schemas.LOG_RECORD, *records)

    store = DailyResults(spark, str(tmp_path))
    monday = at(hours=23, minutes=59)
    tuesday = at(days=1)
    store.rebuild(
        make_log(
            record(1, {"text": "good"}, monday),
            record(2, {"timestamp": "soon"}, monday),
            record(3, {"text": "bad", "timestamp": "soon"}, tuesday),
        ),
        lexicon,
    )
    repaired = make_log(
        record(1, {"text": "ignored"}, monday), record(3, {"text": "bad"}, tuesday)
    )
    assert store.rebuild(repaired, lexicon, first_day=tuesday.date()) == [
        tuesday.date()
    ]

    assert rows(store.results(), "seq", "sentiment", "arrival_day") == [
        (1, "positive", monday.date()),
        (3, "negative", tuesday.date()),
    ]
    assert rows(store.rejects(), "seq", "raw_timestamp", "value") == [
        (2, "soon", b'{"timestamp": "soon"}')
    ]


def test_merge_is_idempotent(spark, lexicon, tmp_path):
    store = CurrentResults(spark, str(tmp_path))
    store.start_from(
        documents(spark, {"id": "a"}, {"id": "b"}, {"id": "b", "text": "last"}, {})
    )
    changes = make_log_records(
        spark,
        {"id": "a", "text": "good"},
        {"id": "a"},
        {"id": "a", "timestamp": ""},
        {"id": "c"},
        {},
    )
    store.merge(changes, lexicon, "first")
    assert rows(store.read(), "id", "text", "source", "action") == [
        ("a", "", None, "updated"),
        ("b", "last", "reddit", "kept"),
        ("c", "", None, "inserted"),
    ]
    before = rows(store.read(), *schemas.RESULT_FIELDS)
    store.merge(changes, lexicon, "second")
    assert rows(store.read(), *schemas.RESULT_FIELDS) == before


def test_score_unseen_inserts_nothing_on_rerun(spark, lexicon, tmp_path):
    store = InsertOnlyResults(spark, str(tmp_path))
    store.know(documents(spark, {"id": "old"}, {"id": None}), "archive")
    log = make_log_records(
        spark, {"id": "old"}, {"id": "new", "text": "bad"}, {"id": "new"}, None
    )
    assert store.score_unseen(log, lexicon, "first") == 1
    assert store.score_unseen(log, lexicon, "second") == 0
    assert rows(store.results.read(), "seq", "id", "sentiment") == [
        (2, "new", "negative")
    ]


def test_daily_rollup_merges_late_results_and_skips_duplicate_loads(spark, tmp_path):
    rollup = DailyRollup(spark, str(tmp_path))
    rollup.merge(documents(spark, {"timestamp": at()}, {"source": None}), "first")
    late_docs = documents(
        spark, {"timestamp": at(hours=5), "confidence": 1.0}, {"source": None}
    )
    assert rollup.merge(late_docs, "second") and not rollup.merge(late_docs, "second")
    assert rows(rollup.read()) == [
        (None, None, "neutral", 2, 0.5),
        (at().date(), "reddit", "neutral", 2, 0.75),
    ]


def test_dashboard_refresh_overwrites_panels(spark, stop_words, tmp_path):
    refresh_dashboard(
        documents(spark, {"text": "old", "source": "x"}), stop_words, str(tmp_path)
    )
    docs = documents(spark, {"text": "the new NEW"}, {"source": None})
    assert rows(refresh_dashboard(docs, stop_words, str(tmp_path))) == [
        ("keyword", "new", 1, 0.5),
        ("sentiment", "neutral", 2, 1.0),
        ("source", None, 1, 0.5),
        ("source", "reddit", 1, 0.5),
        ("total", "all", 2, 1.0),
    ]


def test_export_records_rejections_and_is_idempotent(spark, lexicon, tmp_path):
    connect = connector(spark, str(tmp_path / "my index"))
    log = make_log_records(
        spark,
        {"id": "a", "text": "good " * 200},
        {"id": "a"},
        {"timestamp": "2024-02-30T00:00:00"},
        None,
    )
    for load in ("first", "again"):
        statuses = export_results(
            score_records(log, lexicon),
            IndexTarget(connect, "tone", "x"),
            str(tmp_path / "s"),
            load,
        )
    other_results = score_records(make_log_records(spark, {"id": "other"}), lexicon)
    export_results(
        other_results, IndexTarget(connect, "tone", "y"), str(tmp_path / "s"), "other"
    )

    assert connect().field_types("tone") == FIELD_TYPES
    assert rows(statuses.read_load("again")) == [
        (1, "indexed", None),
        (2, "indexed", None),
        (3, "refused", "timestamp is not a date: '2024-02-30T00:00:00'"),
        (4, "indexed", None),
    ]
    indexed = (
        connect()
        .documents(spark, "tone")
        .select("key", "id", length("text"), "sentiment")
    )
    assert rows(indexed) == [
        ("x:1", "a", 500, "positive"),
        ("x:2", "a", 0, "neutral"),
        ("x:4", None, 0, "neutral"),
        ("y:1", "other", 0, "neutral"),
    ]
    with pytest.raises(ValueError, match="scheme"):
        FolderIndex(str(tmp_path))


def test_term_index_supports_search_and_lookup_with_predicate_pushdown(spark, tmp_path):
    index = TermIndex(spark, str(tmp_path / "terms"))
    docs = documents(
        spark, {"text": "To be, or not TO be"}, {"text": "..."}, {"text": "be"}
    )
    assert index.add(docs.filter("doc_no < 3"), "a") and index.add(
        docs.filter("doc_no = 3"), "b"
    )
    assert not index.add(docs, "b")
    assert rows(index.lookup(["be"])) == [("be", 1, [1, 5]), ("be", 3, [0])]
    assert rows(index.search("BE to"), "doc_no", "matched", "occurrences") == [
        (1, 2, 4),
        (3, 1, 1),
    ]
    assert rows(index.search("BE to", "all"), "doc_no", "matched") == [(1, 2)]
    assert (
        rows(index.search("?!"))
        == rows(index.search("be", terms={"source": ["x"]}))
        == []
    )
    assert "EqualTo(token,be)" in physical_plan(index.lookup(["be"]))


def test_lookup_reads_one_file_regardless_of_input_partition_count(spark, tmp_path):
    docs = spark.range(4000, numPartitions=40).selectExpr(
        "id AS doc_no", "'w' || id % 100 AS text"
    )
    docs = docs.join(documents(spark, {}).drop("doc_no", "text"))
    index = TermIndex(spark, str(tmp_path))
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        index.add(docs, "all")
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    hits = index.lookup(["w0"])
    assert (
        len(index.entries().inputFiles()),
        len(hits.inputFiles()),
        hits.count(),
    ) == (8, 1, 40)


def test_lookup_collects_only_matching_token_ranges(spark, tmp_path, monkeypatch):
    index = TermIndex(spark, str(tmp_path))
    index.add(documents(spark, {"doc_no": 1, "text": "it's é"}), "wanted")
    ranges = spark.range(500).selectExpr(
        "'x' || id AS file", "'a' first_token", "'b' last_token"
    )
    index.ranges.append(ranges, "others")
    collected_rows = []
    original_collect = type(ranges).collect

    def spy_collect(df):
        collected_rows.extend(result := original_collect(df))
        return result

    for method in ("collect", "toLocalIterator"):
        monkeypatch.setattr(type(ranges), method, spy_collect)
    hits = index.lookup(["é", "it's"])
    assert len(collected_rows) == len(hits.inputFiles()) and hits.count() == 2
    assert index.lookup([]).count() == index.lookup(["c"]).count() == 0


@pytest.mark.parametrize(
    "time, valid",
    [
        ("2024-02-12T00:00:00+18:00", True),
        ("2024-02-12T00:00:00+19:00", False),
        ("2024-02-12T00:00:00-18:01", False),
        ("0000-01-01T00:00:00", False),
        ("0001-01-01T00:00:00", True),
    ],
)
def test_store_and_index_accept_same_timestamps(spark, lexicon, tmp_path, time, valid):
    index = connector(spark, str(tmp_path))()
    index.ensure_index("tone", FIELD_TYPES)
    [index_error] = index.put("tone", [("key", f'{{"timestamp": "{time}"}}')])
    [(rejected,)] = rows(
        score_records(make_log_records(spark, {"timestamp": time}), lexicon), "rejected"
    )
    assert (index_error is None) == (not rejected) == valid


def test_commit_does_not_list_previous_batches(spark, tmp_path, monkeypatch):
    for batch_no in range(200):
        (tmp_path / f"batch={batch_no:08d}-old{batch_no}").mkdir()
    table = BatchTable(spark, str(tmp_path), "n bigint")
    table.append(numbers(spark, 1), "first")
    table.replace(numbers(spark, 2))

    monkeypatch.setattr(files, "list_names", lambda *_: pytest.fail("listed a folder"))
    reopened = BatchTable(spark, str(tmp_path))
    assert reopened.append(numbers(spark, 3), "next") and not reopened.append(
        numbers(spark, 4), "first"
    )
    assert (reopened.next_number(), rows(reopened.read())) == (202, [(2,), (3,)])


def test_crash_before_rename_commits_nothing(spark, tmp_path, monkeypatch):
    table = BatchTable(spark, str(tmp_path), "n bigint")
    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr(files, "move_into_place", lambda *_: 1 / 0)
        table.append(numbers(spark, 1), "a")
    assert table.append(numbers(spark, 2), "b") and rows(table.read()) == [(2,)]
    assert table.append(numbers(spark, 1), "a") and rows(table.read()) == [(1,), (2,)]


def test_retention_deletes_only_snapshots_from_same_writer(spark, tmp_path):
    BatchTable(spark, str(tmp_path), "n bigint").replace(numbers(spark, 0))
    table = BatchTable(spark, str(tmp_path))
    for number in (1, 2, 3):
        table.replace(numbers(spark, number), keep=1)
    assert rows(table.read()) == [(3,)]
    assert [rows(spark.read.parquet(path)) for path in table.superseded()] == [[(0,)]]


def test_interrupted_reject_replay_causes_no_data_loss_or_duplicates(
    spark, lexicon, tmp_path
):
    timestamps = [
        "2024-02-12 01:00:00+01:00",
        "13/02/2024 00:30",
        "30/02/2024 00:00",
        " 2024-02-12T00:00:00",
    ]
    store = ResultStore(spark, str(tmp_path))
    store_batch(
        make_log_records(spark, *[{"text": "bad", "timestamp": t} for t in timestamps]),
        lexicon,
        store,
        "a",
    )
    with pytest.MonkeyPatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr(store.rejects, "replace", lambda *_: 1 / 0)
        replay_rejects(store)
    assert (replay_rejects(store), replay_rejects(store)) == (
        ReplayReport(2, 2),
        ReplayReport(0, 2),
    )
    assert rows(store.results.read(), "seq", "timestamp", "sentiment") == [
        (1, at(), "negative"),
        (2, at(days=1, minutes=30), "negative"),
    ]
    assert rows(store.rejects.read(), "seq") == [(3,), (4,)]


def test_erasure_purges_data_and_recovers_from_interruption(spark, tmp_path):
    docs = documents(
        spark,
        {"id": "a", "user_id": "kim", "text": "secret", "timestamp": at(days=-9)},
        {"id": "a", "text": "secret copy"},
        {"user_id": "kim", "text": "secret too"},
        {"id": "b", "text": "secret old", "timestamp": at(microseconds=-1)},
        {"id": "b", "text": "stays", "timestamp": at(), "user_id": "Kim"},
        {"text": "stays too"},
    )
    results = BatchTable(spark, str(tmp_path / "results"), schemas.DOCUMENT)
    index = TermIndex(spark, str(tmp_path / "terms"))
    results.append(docs, "all")
    index.add(docs, "all")
    with pytest.MonkeyPatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr(results, "replace", lambda *_: 1 / 0)
        erase_results(results, index, at(), ["kim"])
    report = erase_results(results, index, at(), ["kim"])

    assert (report.erased, report.kept, report.left_over) == (4, 2, [])
    assert rows(index.search("secret stays"), "doc_no") == [(5,), (6,)]
    file_contents = [
        str(pq.read_table(file).to_pylist()) for file in tmp_path.rglob("*.parquet")
    ]
    assert file_contents and not any("secret" in content for content in file_contents)

    # A later run did not write the directories it supersedes, so it reports them without deleting.
    later_report = erase_results(
        BatchTable(spark, results.path),
        TermIndex(spark, str(tmp_path / "terms")),
        at(days=1),
    )
    assert later_report.erased == 1 and len(later_report.left_over) == 4


def test_purge_handles_large_number_of_owned_directories(spark, tmp_path):
    table = BatchTable(spark, str(tmp_path), "n bigint")
    table.append(numbers(spark, 1), "first")
    # Use fake paths to simulate the batch directories of a long-running job.
    table._own_folders.extend(f"{table.path}/batch={n}-gone" for n in range(1, 20_000))
    table.replace(numbers(spark, 2))
    assert (
        table.purge() == [] and table.batches() == [] and rows(table.read()) == [(2,)]
    )
