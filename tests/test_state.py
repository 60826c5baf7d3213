"""Tests for stateful streaming jobs: state storage, per-batch I/O and hot key handling."""

import json
import random
from pathlib import Path
from types import SimpleNamespace

import pyarrow as pa
import pytest
from pyspark.sql.functions import explode, input_file_name, lit, sequence

from tests.stage import StreamingHarness
from tests.support import START, at, documents, make_df, pages, posts, record, rows
from tonewatch import schemas
from tonewatch.cli import main
from tonewatch.sources.batch_table import BatchTable
from tonewatch.streaming import authors, recent
from tonewatch.streaming.authors import AuthorSessions, NegativeStreaks
from tonewatch.streaming.links import SharedLinks
from tonewatch.streaming.posts import CurrentPosts
from tonewatch.streaming.runtime import ROCKSDB_CONF, start_stateful_query

EVENT_SCHEMA = "key string, turn bigint, seq bigint, mark string"


@pytest.mark.parametrize("depth, skip, slice_turns", [(1, None, 4), (3, "mark", 16)])
def test_recent_records_match_sequential_log_scan(
    spark, tmp_path, monkeypatch, depth, skip, slice_turns
):
    monkeypatch.setattr(recent, "SLICE_TURNS", slice_turns)
    rng = random.Random(depth)
    keys = ["hot"] * 12 + ["warm"] * 3 + ["slice 0", "", None, *"abc"]
    events = [
        {
            "key": rng.choice(keys),
            "turn": seq // 2 - 50,
            "seq": seq,
            "mark": rng.choice("xyz"),
        }
        for seq in range(600)
    ]
    events[7]["mark"] = events[8]["mark"] = None
    history_by_key, expected = {}, []
    for event in events:
        history = history_by_key.setdefault(event["key"], [])
        is_duplicate = (
            skip and history and event["mark"] and event["mark"] == history[0]["mark"]
        )
        if event["key"] is not None and not is_duplicate:
            history.insert(0, event)
            expected.append(([entry["seq"] for entry in history[: depth + 1]],))

    harness = StreamingHarness(spark, tmp_path, EVENT_SCHEMA)
    table = BatchTable(spark, harness.output, "seq array<bigint>")

    def start(stream, checkpoint, available_now):
        windows_df = recent.with_recent_records(
            stream, "key", ["seq"], depth, skip
        ).select("recent.seq")
        return start_stateful_query(
            windows_df, table.append, checkpoint, available_now, "append"
        )

    for batch in (events[:251], events[251:]):
        harness.add(make_df(spark, EVENT_SCHEMA, *rng.sample(batch, len(batch))))
        harness.run(SimpleNamespace(start=start))
        harness.lose_last_commit()
    assert rows(table.read()) == expected


def test_hot_key_sends_one_state_entry_per_slice():
    seqs = list(range(20_000))
    marks = list(map(str, seqs))
    values = ["{}"] * len(seqs)
    hot_key_data = {
        "key": ["bot"] * len(seqs),
        "turn": seqs,
        "seq": seqs,
        "mark": marks,
    }
    entries = recent._compute_slice_windows(
        pa.table({**hot_key_data, "values": values, "arrival": seqs}), 3
    )
    [state_entry] = [
        entry["entry"] for entry in entries.to_pylist() if entry["route"] == "key bot"
    ]
    assert (
        list(map(len, json.loads(state_entry)[:2])) == [4, 3]
        and len(entries) == 1 + 20_000 - 4
    )


@pytest.mark.parametrize("length, alerts", [(1, [(1, 1), (4, 4)]), (2, [(2, 1)])])
def test_negative_streak_alerts_with_custom_length(
    spark, lexicon, tmp_path, length, alerts
):
    harness = StreamingHarness(spark, tmp_path)
    texts = ["bad", "bad", "good", "bad"]
    messages = [
        {"user_id": "kim", "id": n, "text": text} for n, text in enumerate(texts)
    ]
    harness.log(
        *[
            record(n, message, at(microseconds=7))
            for n, message in enumerate(messages, 1)
        ]
    )
    harness.run(job := NegativeStreaks(spark, harness.output, lexicon, length))
    assert rows(job.read(), "alert_seq", "first_seq") == alerts
    assert set(rows(job.read(), "alert_at")) == {(at(microseconds=7),)}


def test_batch_io_is_independent_of_state_size(spark, lexicon, tmp_path):
    def measure_batch_io(num_keys: int) -> tuple[int, int, int]:
        """Return state store reads, writes and total bytes written for a batch of 1,000 posts."""
        harness = StreamingHarness(spark, tmp_path / str(num_keys), schemas.POST)
        job = CurrentPosts(spark, harness.output, lexicon)
        posts_df = posts(spark, {}).withColumn(
            "id", explode(sequence(lit(1), lit(num_keys)))
        )
        harness.add(posts_df)
        harness.run(job)
        harness.add(
            posts_df.filter("id <= 1000").withColumn("fetched_at", lit(at(hours=1)))
        )
        [state] = harness.run(job).lastProgress.stateOperators
        assert state.numRowsTotal == num_keys == job.read().count()
        batch_files = [*Path(job.table.versions.newest()[-1].path).glob("*.parquet")]
        batch_files += Path(harness.checkpoint).glob("state/*/*/2.changelog")
        reads, writes = (
            state.customMetrics[f"rocksdb{op}Count"] for op in ("Get", "Put")
        )
        return reads, writes, sum(file.stat().st_size for file in batch_files)

    small_state_io = measure_batch_io(2000)
    large_state_io = measure_batch_io(200_000)
    assert min(small_state_io) >= 1000 and large_state_io == pytest.approx(
        small_state_io, rel=0.05
    )
    assert all(spark.conf.get(conf_key, None) is None for conf_key in ROCKSDB_CONF)


def test_sessions_resume_from_state_store_not_output_table(spark, tmp_path):
    harness = StreamingHarness(spark, tmp_path, schemas.DOCUMENT)
    harness.add(
        documents(spark, {"user_id": "kim"}, {"user_id": "lee"}, timestamp=START)
    )
    harness.run(AuthorSessions(spark, str(tmp_path / "first")))
    later_message = {
        "user_id": "kim",
        "timestamp": at(minutes=30),
        "sentiment": "negative",
    }
    harness.add(documents(spark, later_message))
    harness.run(job := AuthorSessions(spark, str(tmp_path / "second")))
    assert rows(job.read()) == [("kim", START, at(minutes=30), 2, 0, 1)]


def test_grouped_state_sessions_match_per_author_state(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(authors, "GROUPS_PER_PARTITION", 2)
    session = spark.newSession()
    rng = random.Random(3)
    harness = StreamingHarness(session, tmp_path / "grouped", schemas.DOCUMENT)
    job = AuthorSessions(session, harness.output, grouped_state=True)
    user_ids = [None, "", "deleted", "unknown", *["bot"] * 10, *map(str, range(40))]
    times = [None, *[at(minutes=15 * n) for n in range(-20, 20)]]
    choices = {
        "user_id": user_ids,
        "timestamp": times,
        "sentiment": [None, "positive", "negative"],
    }
    # Restarts with a different shuffle partition count must still find each author's state.
    for num_partitions, size in [(2, 300), (5, 0), (3, 300)]:
        session.conf.set("spark.sql.shuffle.partitions", num_partitions)
        batch = [
            {col: rng.choice(values) for col, values in choices.items()}
            for _ in range(size)
        ]
        harness.add(documents(session, *batch, *batch[:50], id="repeated"))
        harness.run(job)
    harness.lose_last_commit()
    [state] = harness.run(job).lastProgress.stateOperators
    assert state.numRowsTotal == 4

    per_author_job = AuthorSessions(session, str(tmp_path / "by-author"))
    per_author_job.start(
        harness.feeds[0].stream(), str(tmp_path / "checkpoint"), True
    ).awaitTermination()
    expected = rows(per_author_job.read())
    assert (
        rows(job.read()) == expected and len({author for author, *_ in expected}) == 42
    )


def test_salted_join_spreads_hot_url_across_tasks(spark, lexicon, tmp_path):
    harness = StreamingHarness(spark, tmp_path, schemas.POST, schemas.TWEET_PAGE)
    url = "https://news.example/1"
    harness.add(posts(spark, *[{"id": post_id, "url": url} for post_id in "ppqr"]), 0)
    harness.add(
        pages(
            spark, [{"id": n, "text": url, "created_at": START} for n in range(4000)]
        ),
        1,
    )
    job = SharedLinks(spark, harness.output, lexicon, salts=32)
    operators = [
        state.operatorName for state in harness.run(job).lastProgress.stateOperators
    ]
    rows_per_task = [
        count for _, count in rows(job.read().groupBy(input_file_name()).count())
    ]
    assert (
        sum(rows_per_task) == job.read().distinct().count() == 12_000
        and max(rows_per_task) < 4000
    )
    assert "symmetricHashJoin" in operators


def test_post_is_replicated_only_to_salts_with_matching_tweets(
    spark, lexicon, tmp_path
):
    harness = StreamingHarness(spark, tmp_path, schemas.POST, schemas.TWEET_PAGE)
    url = "https://news.example/1"
    job = SharedLinks(spark, harness.output, lexicon)
    post = {"id": "p", "url": url, "created_utc": at(hours=23).timestamp()}
    tweet = {"id": 1, "text": f"{url} {url}", "created_at": at(hours=23)}
    unmatched_posts = [{"id": str(n), "url": f"{url}/{n}"} for n in range(100)]
    harness.add(
        posts(
            spark, post, post, *[{**post, col: None} for col in post], *unmatched_posts
        ),
        0,
    )
    harness.add(
        pages(spark, [tweet, *[{**tweet, col: None} for col in tweet]], [], None), 1
    )
    harness.run(job)
    # These tweets add new salts in the next time bucket, after the post is already in state.
    later_tweets = [
        {"id": n, "text": url, "created_at": at(hours=25)} for n in range(2, 22)
    ]
    harness.add(
        pages(spark, [tweet, {**tweet, "text": f"good {url}"}, *later_tweets]), 1
    )
    operators = harness.run(job).lastProgress.stateOperators
    assert rows(
        job.read(), "post_id", "tweet_id", "delay_seconds", "tweet_sentiment"
    ) == [
        ("p", 1, 0, "neutral"),
        ("p", 1, 0, "positive"),
        *[("p", n, 7200, "neutral") for n in range(2, 22)],
    ]
    join_state_rows = sum(
        op.numRowsTotal for op in operators if op.operatorName == "symmetricHashJoin"
    )
    assert 0 < join_state_rows < job.salts * len(unmatched_posts)


def is_fallocate_enabled(query) -> bool:
    conf = query._jsq.streamingQuery().lastExecution().sparkSession().conf()
    return (
        conf.get("spark.sql.streaming.stateStore.rocksdb.allowFAllocate", "true")
        == "true"
    )


def test_shared_links_disables_rocksdb_preallocation(spark, lexicon, tmp_path):
    harness = StreamingHarness(spark, tmp_path, schemas.POST, schemas.TWEET_PAGE)
    harness.add(posts(spark, {"id": "p", "url": "https://news.example/1"}))
    assert not is_fallocate_enabled(
        harness.run(SharedLinks(spark, harness.output, lexicon))
    )


def test_author_sessions_disables_rocksdb_preallocation(spark, tmp_path):
    harness = StreamingHarness(spark, tmp_path, schemas.DOCUMENT)
    harness.add(documents(spark, {"user_id": "kim", "timestamp": START}))
    assert not is_fallocate_enabled(harness.run(AuthorSessions(spark, harness.output)))


def test_local_session_defaults_to_one_state_store_per_core(spark, tmp_path):
    session = spark.newSession()
    session.conf.unset("spark.sql.shuffle.partitions")
    harness = StreamingHarness(session, tmp_path, schemas.DOCUMENT)
    harness.add(documents(session, {"user_id": "kim", "timestamp": START}))
    [state] = harness.run(
        AuthorSessions(session, harness.output)
    ).lastProgress.stateOperators
    assert state.numShufflePartitions == spark.sparkContext.defaultParallelism
    assert session.conf.get("spark.sql.shuffle.partitions") == "200"


def test_grouped_state_deduplicates_all_ids_with_one_row_per_group(
    spark, lexicon_table, tmp_path, monkeypatch
):
    monkeypatch.setattr(recent, "STATE_GROUPS", 4)
    harness = StreamingHarness(spark, tmp_path)
    lexicon_path = str(tmp_path / "lexicon")
    lexicon_table.write.parquet(lexicon_path)
    path_args = [
        "--log",
        harness.feeds[0].path,
        "--output",
        harness.output,
        "--lexicon",
        lexicon_path,
    ]
    for first_seq, texts in ((0, ["one", "one"]), (100, ["one", "edited"])):
        harness.log(
            *[
                record(first_seq + n, {"id": n, "text": texts[n % 2]})
                for n in range(100)
            ]
        )
        main(
            [*"live dedupe --grouped-state --start earliest --once".split(), *path_args]
        )
    results_df = BatchTable(spark, f"{harness.output}/table/results").read()
    assert rows(results_df, "seq") == [
        (seq,) for seq in [*range(100), *range(101, 200, 2)]
    ]
    assert spark.read.load(f"{harness.output}/checkpoint", "statestore").count() == 4
