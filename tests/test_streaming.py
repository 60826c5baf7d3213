"""Tests for the streaming jobs across micro-batches, restarts and crashes."""

import os
import signal
import threading
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from tests.stage import StreamingHarness
from tests.support import START, at, documents, make_df, pages, posts, record, rows
from tonewatch import schemas
from tonewatch.jobs.export import IndexTarget
from tonewatch.jobs.ingest import forum_feed, read_published_messages
from tonewatch.scoring.lexicon import LexiconScorer
from tonewatch.sources.batch_table import BatchTable
from tonewatch.sources.ledger import SENT_LISTING_SCHEMA
from tonewatch.sources.message_log import FolderLog
from tonewatch.sources.search_index import connector
from tonewatch.streaming.authors import AuthorSessions, NegativeStreaks
from tonewatch.streaming.dedupe import DedupedResults
from tonewatch.streaming.ingest import ScheduledIngest
from tonewatch.streaming.links import SharedLinks
from tonewatch.streaming.posts import CurrentPosts
from tonewatch.streaming.runtime import run_until_stopped
from tonewatch.streaming.scoring import ResultStore, start_scoring
from tonewatch.streaming.totals import (
    DailyWordCloud,
    HourlySentiment,
    LiveDashboard,
    NegativeShareAlerts,
)


@pytest.fixture
def stage(spark, tmp_path):
    return StreamingHarness(spark, tmp_path)


def written(**offset) -> str:
    return at(**offset).isoformat()


def test_batch_writes_results_and_rejects_and_reports_metrics(stage, lexicon):
    stage.log(
        record(1, {"id": "bad time", "text": "great", "timestamp": "yesterday"}),
        record(
            2, {"id": "a", "text": "awful " * 100, "timestamp": "2020-01-01T00:00:00"}
        ),
        record(3, b"not json"),
        record(4, {"id": "a", "text": "fine"}),
        record(5, {"id": "b", "text": "good"}),
    )
    reports = []
    store = stage.score(lexicon, on_report=reports.append)

    assert rows(store.results.read(), "seq", "id", "sentiment") == [
        (2, "a", "negative"),
        (3, None, "neutral"),
        (4, "a", "neutral"),
        (5, "b", "positive"),
    ]
    assert rows(store.rejects.read(), "seq", "raw_timestamp") == [(1, "yesterday")]
    [report] = reports
    assert report.counts == {
        "found": 5,
        "indexed": 4,
        "positive": 2,
        "neutral": 1,
        "negative": 1,
        "blank": 1,
        "score_errors": 0,
        "write_errors": 1,
        "errors": 1,
    }
    assert report.preview == [
        ("😞 a... → NEGATIVE (0.99)", "awful " * 10 + "..."),
        ("😐 ... → NEUTRAL (0.00)", "..."),
        ("😐 a... → NEUTRAL (0.60)", "fine..."),
    ]


def test_crash_after_write_causes_no_data_loss_or_duplicates(stage, lexicon, tmp_path):
    def crash(report):
        raise RuntimeError("power cut")

    stage.log(record(1, {}))
    stage.score(lexicon)
    stage.log(record(2, {}), record(3, {"timestamp": ""}))
    with pytest.raises(StreamingQueryException, match="power cut"):
        stage.score(lexicon, on_report=crash)
    stage.log(record(4, {}))
    reports = []
    store = stage.score(lexicon, on_report=reports.append)

    assert [report.counts["found"] for report in reports] == [2, 1]
    assert rows(store.results.read(), "seq") == [(1,), (2,), (4,)]
    assert rows(store.rejects.read(), "seq") == [(3,)]

    # Batch IDs reset with a new checkpoint, so these batches must not be skipped as replays.
    stage.score(lexicon, checkpoint=str(tmp_path / "another"))
    assert store.results.read().count() == 6


def test_backlog_is_processed_in_rate_limited_batches(
    spark, stage, lexicon, monkeypatch
):
    monkeypatch.setattr("tonewatch.sources.message_log.BATCH_BYTES_PER_CORE", 1)
    stage.log(record(1, {}))
    stage.log(record(2, {}), record(3, {}))
    log = FolderLog(spark, stage.feeds[0].path)
    store = ResultStore(spark, stage.output)
    reports = []
    records = log.stream(stage.checkpoint, "earliest", **log.batch_limit())
    query = start_scoring(
        records, lexicon, store, stage.checkpoint, True, on_report=reports.append
    )
    query.awaitTermination()
    assert [report.counts["found"] for report in reports] == [1, 2]
    assert rows(store.documents(), "doc_no") == [(1,), (2,), (3,)]


def test_latest_skips_backlog_only_on_first_start(stage, lexicon):
    stage.log(record(1, {}))
    assert rows(stage.score(lexicon, "latest").results.read()) == []
    stage.log(record(2, {}))
    stage.score(lexicon, "latest")
    stage.log(record(3, {}))
    assert rows(stage.score(lexicon, "earliest").results.read(), "seq") == [(2,), (3,)]


def test_restart_ignores_missing_log_files(stage, lexicon):
    stage.log(record(1, {}))
    stage.score(lexicon)
    stage.lose_last_commit()
    for file in Path(stage.feeds[0].path).glob("*/*.parquet"):
        file.unlink()
    stage.log(record(2, {}))
    assert rows(stage.score(lexicon).results.read(), "seq") == [(1,), (2,)]


def test_sigterm_stops_query_gracefully(spark, stage, lexicon):
    stage.log(record(1, {}))
    store = ResultStore(spark, stage.output)

    def schedule_sigterm(report):
        threading.Timer(1, os.kill, (os.getpid(), signal.SIGTERM)).start()

    query = start_scoring(
        stage.feeds[0].stream(),
        lexicon,
        store,
        stage.checkpoint,
        on_report=schedule_sigterm,
    )
    run_until_stopped(query)
    assert not query.isActive and query.exception() is None
    assert store.results.read().count() == 1


def test_dashboard_updates_after_each_batch(spark, tmp_path):
    stage = StreamingHarness(spark, tmp_path, schemas.DOCUMENT)
    job = LiveDashboard(spark, stage.output)
    stage.add(documents(spark, {"timestamp": at()}, {"source": None}))
    stage.run(job)
    assert rows(job.read()) == [
        (None, "neutral", 1, 0.5, None),
        ("reddit", "neutral", 1, 0.5, START),
    ]

    stage.lose_last_commit()
    stage.add(documents(spark, {"timestamp": at(days=-99), "confidence": 1.0}))
    stage.run(job)
    assert rows(job.read())[1] == ("reddit", "neutral", 2, 0.75, START)


def test_late_message_updates_hourly_aggregate(spark, stage, lexicon):
    job = HourlySentiment(spark, stage.output, lexicon)
    future_message = {"timestamp": written(days=300)}
    stage.log(
        record(1, {"text": "good", "timestamp": written()}), record(2, future_message)
    )
    stage.run(job)
    stage.lose_last_commit()
    stage.log(
        record(3, {"text": "bad", "timestamp": written(minutes=59)}),
        record(4, {"text": "bad"}),
    )
    stage.run(job)
    assert rows(job.read()) == [
        (START, None, 2, 1, 1, 0),
        (at(days=300), None, 1, 0, 0, 1),
    ]


def test_word_cloud_ranks_by_cumulative_count_across_batches(spark, stage, stop_words):
    job = DailyWordCloud(spark, stage.output, stop_words, size=2)
    stage.log(record(1, {"text": "the x y z"}), record(2, {"text": "x x y"}))
    stage.run(job)
    stage.log(
        record(3, {"text": "z"}),
        record(4, {"text": "Z"}),
        record(5, {"text": "y"}, at(days=1)),
    )
    stage.run(job)
    assert rows(job.read(), "arrival_day", "rank", "keyword", "docs") == [
        (START.date(), 1, "z", 3),
        (START.date(), 2, "x", 2),
        (at(days=1).date(), 1, "y", 1),
    ]


def test_sliding_windows_count_only_on_time_records(spark, stage, lexicon):
    job = NegativeShareAlerts(spark, stage.output, lexicon, min_docs=2)
    negative = {"text": "bad", "timestamp": written()}
    stage.log(
        record(1, negative),
        record(2, negative, at(seconds=-1)),
        record(3, {"text": "bad"}),
    )
    stage.run(job)
    stage.lose_last_commit()
    stage.log(
        record(4, negative, at(hours=6)),
        record(5, negative, at(hours=6, microseconds=1)),
    )
    stage.run(job)
    assert rows(job.read(), "window_start", "docs", "negative_share", "alert") == [
        (at(minutes=minutes), 2, 1.0, True) for minutes in (-45, -30, -15, 0)
    ]
    assert rows(job.set_aside.read(), "seq", "reason") == [
        (2, "ahead of its arrival"),
        (3, "no valid time"),
        (5, "too late"),
    ]


def test_deduplicates_across_restarts_and_keeps_edits(spark, stage, lexicon):
    def run():
        job = DedupedResults(spark, stage.output, lexicon)
        stage.run(job)
        return job

    original = {"id": "a", "text": "one"}
    edited = {"id": "a", "text": "two"}
    old_record = record(4, {"id": "old"}, at(days=-30))
    stage.log(record(1, original), record(2, {"id": "b"}), record(3, {}), old_record)
    run()
    stage.lose_last_commit()
    stage.log(
        record(5, original, at(hours=24)),
        record(6, {"id": "b"}, at(hours=24, microseconds=1)),
        record(7, {}, at(hours=25)),
        record(8, {**edited, "timestamp": "rejected"}, at(hours=25)),
        record(9, original, at(hours=48)),
        record(10, edited, at(hours=48)),
        record(11, original, at(hours=48)),
        record(12, {"id": "b"}, at(hours=48)),
    )
    job = run()
    assert [seq for (seq,) in rows(job.read(), "seq")] == [1, 2, 3, 4, 6, 7, 10, 11]
    state = spark.read.load(stage.checkpoint, "statestore")
    assert rows(state, "key.route") == [("key a",), ("key b",), ("key old",)]


def test_negative_streak_spans_batches_and_alerts_once(spark, stage, lexicon):
    def make_record(author, seq, message_id, text="bad"):
        return record(seq, {"user_id": author, "id": message_id, "text": text})

    job = NegativeStreaks(spark, stage.output, lexicon)
    stage.log(
        make_record("kim", 1, "a"),
        make_record("kim", 2, "b"),
        *[make_record("lee", 3 + n, f"l{n}") for n in range(3)],
    )
    stage.run(job)
    stage.lose_last_commit()
    stage.log(
        make_record("kim", 6, "b", "good"),
        make_record("kim", 7, "a"),
        make_record("lee", 8, "l3"),
        make_record("lee", 9, "l4", "fine"),
        *[make_record("lee", 10 + n, f"m{n}") for n in range(4)],
        *[make_record("deleted", 14 + n, f"d{n}") for n in range(3)],
    )
    stage.run(job)
    assert rows(job.read(), "alert_seq", "user_id", "first_seq") == [
        (5, "lee", 3),
        (7, "kim", 1),
        (12, "lee", 10),
    ]


def test_late_result_merges_two_sessions(spark, tmp_path):
    def make_author_docs(*minutes):
        return documents(
            spark, *[{"timestamp": at(minutes=m)} for m in minutes], user_id="kim"
        )

    stage = StreamingHarness(spark, tmp_path, schemas.DOCUMENT)
    job = AuthorSessions(spark, stage.output)
    stage.add(make_author_docs(0, 0, 60, 500))
    stage.run(job)
    assert job.read().count() == 3
    stage.lose_last_commit()
    stage.add(make_author_docs(30, -30, 90.001))
    stage.run(job)
    assert rows(job.read(), "session_start", "session_end", "docs") == [
        (at(minutes=-30), at(minutes=60), 5),
        (at(minutes=90.001), at(minutes=90.001), 1),
        (at(minutes=500), at(minutes=500), 1),
    ]


def test_out_of_order_poll_updates_only_first_seen_and_best_rank(
    spark, lexicon, tmp_path
):
    stage = StreamingHarness(spark, tmp_path, schemas.POST)
    job = CurrentPosts(spark, stage.output, lexicon)
    stage.add(
        posts(
            spark,
            {"id": "p", "title": "good", "listing_rank": 5, "fetched_at": at(hours=1)},
        )
    )
    stage.run(job)
    stage.add(posts(spark, {"id": "p", "title": "bad", "listing_rank": 2, "score": 9}))
    stage.run(job)
    assert rows(
        job.read(), "score", "first_seen", "last_seen", "best_rank", "sentiment"
    ) == [(None, START, at(hours=1), 2, "positive")]


def test_shared_links_join_regardless_of_arrival_order(spark, lexicon, tmp_path):
    def make_tweet(tweet_id, url, **offset):
        return {"id": tweet_id, "text": f"good {url}", "created_at": at(**offset)}

    stage = StreamingHarness(spark, tmp_path, schemas.POST, schemas.TWEET_PAGE)
    job = SharedLinks(spark, stage.output, lexicon)
    early = "https://news.example/early"
    late = "https://news.example/late"
    stage.add(posts(spark, {"id": "p", "url": early}), 0)
    stage.add(
        pages(
            spark, [make_tweet(1, late, hours=24), make_tweet(2, early, seconds=1.2)]
        ),
        1,
    )
    stage.run(job)
    stage.lose_last_commit()
    stage.add(posts(spark, {"id": "p", "url": early}, {"id": "q", "url": late}), 0)
    outside_window = [
        make_tweet(3, early, microseconds=-1),
        make_tweet(4, early, hours=24, microseconds=1),
    ]
    stage.add(
        pages(
            spark,
            [*outside_window, make_tweet(2, early, seconds=1.7), make_tweet(5, early)],
        ),
        1,
    )
    stage.run(job)
    assert rows(
        job.read(), "post_id", "tweet_id", "delay_seconds", "tweet_sentiment"
    ) == [
        ("p", 2, 1, "positive"),
        ("p", 5, 0, "positive"),
        ("q", 1, 86400, "positive"),
    ]


@pytest.mark.parametrize("start, stored", [("earliest", [1, 2, 3]), ("latest", [2, 3])])
def test_backdated_file_is_scored(stage, lexicon, start, stored):
    stage.log(record(1, {}))
    stage.score(lexicon, start)
    stage.log(record(2, {}))
    stage.score(lexicon, start)
    stage.log(record(3, {}))
    stage.backdate_last_load(30)
    assert [
        seq for (seq,) in rows(stage.score(lexicon, start).results.read(), "seq")
    ] == stored


def test_word_cloud_counts_record_five_days_late(spark, stage, stop_words):
    job = DailyWordCloud(spark, stage.output, stop_words)
    for seq, (text, day) in enumerate([("x", 0), ("y", 5), ("y", 5), ("x late", 0)]):
        stage.log(record(seq, {"text": text}, at(days=day)))
        stage.run(job)
    stage.lose_last_commit()
    stage.run(job)
    assert rows(job.read(), "arrival_day", "keyword", "docs") == [
        (START.date(), "late", 1),
        (START.date(), "x", 2),
        (at(days=5).date(), "y", 2),
    ]


def test_future_dated_record_does_not_break_deduplication(spark, stage, lexicon):
    job = DedupedResults(spark, stage.output, lexicon)
    stage.log(record(1, {"id": "a"}), record(2, {"id": "b"}, at(days=900)))
    stage.run(job)
    stage.log(record(3, {"id": "a"}, at(hours=1)))
    stage.run(job)
    assert rows(job.read(), "seq") == [(1,), (2,)]


def test_streaming_jobs_run_with_large_lexicon(spark, tmp_path):
    scorer = LexiconScorer(
        spark.range(50_000).selectExpr("'w' || id AS term", "int(id % 7 - 3) AS weight")
    )
    hourly_stage = StreamingHarness(spark, tmp_path / "hourly")
    hourly_stage.log(
        *[
            record(n, {"text": f"w{n}", "timestamp": written()})
            for n in range(49_000, 49_007)
        ]
    )
    hourly_stage.run(job := HourlySentiment(spark, hourly_stage.output, scorer))
    assert rows(job.read(), "positive", "negative", "neutral") == [(2, 2, 3)]

    posts_stage = StreamingHarness(spark, tmp_path / "posts", schemas.POST)
    posts_stage.add(posts(spark, {"id": "p", "title": "never w49000"}))
    posts_stage.run(job := CurrentPosts(spark, posts_stage.output, scorer))
    assert rows(job.read(), "sentiment", "confidence") == [("positive", 5 / 7)]


def test_rate_limited_batches_preserve_log_order_within_load(spark, tmp_path):
    log = FolderLog(spark, str(tmp_path / "log"))
    values = spark.range(12, numPartitions=6).selectExpr("binary(string(id)) AS value")
    log.publish(values.selectExpr("value", "timestamp(null) AS fetched_at"), "load")
    consumed = []
    checkpoint = str(tmp_path / "checkpoint")
    writer = log.stream(checkpoint, "earliest", maxFilesPerTrigger="1").writeStream
    writer = writer.foreachBatch(
        lambda batch, _: consumed.extend(rows(batch, "seq", "value"))
    )
    writer.trigger(availableNow=True).start(
        checkpointLocation=checkpoint
    ).awaitTermination()
    assert [int(value) for _, value in consumed] == list(range(12))


def test_each_batch_is_written_once_to_catalog_table_and_index(
    spark, stage, lexicon, tmp_path
):
    target = IndexTarget(connector(spark, str(tmp_path / "index")), "tone", "log")

    def run():
        store = ResultStore(spark, stage.output, "streamed", target)
        records = stage.feeds[0].stream()
        start_scoring(
            records, lexicon, store, stage.checkpoint, True
        ).awaitTermination()
        return rows(spark.sql("SELECT seq, sentiment FROM streamed"))

    stage.log(
        record(1, {"text": "good", "timestamp": written()}),
        record(2, {"timestamp": "?"}),
    )
    assert run() == [(1, "positive")]
    stage.lose_last_commit()
    stage.log(record(3, None))
    assert run() == [(1, "positive"), (3, "neutral")]
    assert rows(
        spark.read.json(str(tmp_path / "index/tone")), "key", "document.timestamp"
    ) == [("log:1", written()), ("log:3", None)]


def test_repaired_listing_is_published_exactly_once_despite_crash(spark, tmp_path):
    landing = tmp_path / "landing"
    log = FolderLog(spark, str(tmp_path / "log"))
    ingest = ScheduledIngest(spark, log, str(tmp_path / "memory"))
    posts(spark, {"id": "a"}).write.parquet(str(landing / "movies"))
    # Simulate a corrupt Parquet file.
    (landing / "gaming.parquet").write_text("cut short")
    report = ingest.run(forum_feed(), str(landing), "first")
    [(path, reason)] = rows(ingest.damaged_files(), "path", "reason")
    assert (
        report.sent == 1
        and report.damaged == {path: reason}
        and path.endswith("gaming.parquet")
    )

    repaired = posts(spark, {"id": "b", "subreddit": "gaming"}, {"id": "a"})
    pq.write_table(repaired.toArrow(), landing / "gaming.parquet")
    with pytest.MonkeyPatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr(ingest.ledger, "append", lambda *_: 1 / 0)
        ingest.run(forum_feed(), str(landing), "second")
    repaired.write.parquet(str(landing / "landed twice"))
    assert ingest.run(forum_feed(), str(landing), "third").sent == 0
    assert rows(read_published_messages(forum_feed(), log), "id") == [
        ("reddit_a",),
        ("reddit_b",),
    ]
    assert rows(ingest.damaged_files()) == []


def test_empty_file_is_reported_then_ingested_once_populated(spark, tmp_path):
    landing = tmp_path / "land ing"
    log = FolderLog(spark, str(tmp_path / "log"))
    ingest = ScheduledIngest(spark, log, str(tmp_path / "memory"))
    posts(spark, {"id": "a"}).write.parquet(str(landing / "movies"))
    (landing / "gaming 100%.parquet").touch()
    report = ingest.run(forum_feed(), str(landing), "first")
    assert report.sent == 1 and list(report.damaged.values()) == ["The file is empty"]
    assert dict(rows(ingest.damaged_files(), "path", "reason")) == report.damaged

    repaired = posts(spark, {"id": "b", "subreddit": "gaming"})
    pq.write_table(repaired.toArrow(), landing / "gaming 100%.parquet")
    assert [ingest.run(forum_feed(), str(landing), run_id).sent for run_id in "23"] == [
        1,
        0,
    ]
    assert rows(read_published_messages(forum_feed(), log), "id") == [
        ("reddit_a",),
        ("reddit_b",),
    ]


def test_ingest_reads_each_file_once_and_validates_all_columns(
    spark, tmp_path, monkeypatch
):
    landing = tmp_path / "landing"
    log = FolderLog(spark, str(tmp_path / "log"))
    ingest = ScheduledIngest(spark, log, str(tmp_path / "memory"))
    valid_path = landing / "sound.parquet"
    corrupt_path = landing / "torn.parquet"
    landing.mkdir()
    for path in (valid_path, corrupt_path):
        pq.write_table(posts(spark, {"id": path.stem}).toArrow(), path)
    # Corrupt the first data page of the last column, leaving the footer intact.
    row_group = pq.read_metadata(corrupt_path).row_group(0)
    with corrupt_path.open("r+b") as file:
        file.seek(row_group.column(row_group.num_columns - 1).data_page_offset)
        file.write(b"\xff" * 16)
    original_append = ingest.file_states.append

    def corrupt_file_then_append(states, load):
        valid_path.write_text("a second read would fail")
        return original_append(states, load)

    monkeypatch.setattr(ingest.file_states, "append", corrupt_file_then_append)
    spark.catalog.clearCache()
    report = ingest.run(forum_feed(), str(landing), "first")
    assert [Path(path).name for path in report.damaged] == [corrupt_path.name]
    assert rows(read_published_messages(forum_feed(), log), "id") == [("reddit_sound",)]
    assert spark._jsparkSession.sharedState().cacheManager().isEmpty()


def test_ingest_prunes_ledger_partitions_by_poll_day(spark, tmp_path, monkeypatch):
    monkeypatch.setattr("tonewatch.streaming.ingest._COMPACT_EVERY", 1)
    landing = tmp_path / "landing"
    log = FolderLog(spark, str(tmp_path / "log"))
    ingest = ScheduledIngest(spark, log, str(tmp_path / "memory"))
    tuesday_post = {"id": "b", "fetched_at": at(days=1)}
    posts(spark, {"id": "a"}, tuesday_post).write.parquet(str(landing / "first"))
    assert ingest.run(forum_feed(), str(landing), "first").sent == 2

    # Corrupt Monday's partition so that the next run fails if it reads it.
    [monday_file] = tmp_path.glob("memory/sent/poll_day=2024-02-12/*/*.parquet")
    monday_file.write_text("not Parquet")
    wednesday_post = {"id": "c", "fetched_at": at(days=2)}
    posts(spark, tuesday_post, wednesday_post).write.parquet(str(landing / "next"))
    assert ingest.run(forum_feed(), str(landing), "second").sent == 1


def test_unpartitioned_ledger_is_migrated(spark, tmp_path):
    ledger_entry = {
        "run": "old",
        "source": "reddit",
        "fetched_at": START,
        "listing": "movies",
    }
    legacy_ledger = BatchTable(spark, str(tmp_path / "ledger"), SENT_LISTING_SCHEMA)
    legacy_ledger.append(
        make_df(spark, SENT_LISTING_SCHEMA, ledger_entry, ids=["a"]), "reddit-1"
    )
    ingest = ScheduledIngest(
        spark, FolderLog(spark, str(tmp_path / "log")), str(tmp_path)
    )
    posts(spark, {"id": "a"}).write.parquet(str(tmp_path / "landing"))
    assert ingest.run(forum_feed(), str(tmp_path / "landing"), "new").sent == 0
    assert rows(ingest.sent_per_run()) == [("old", "reddit", 1)]
