"""Tests that streaming expiry keeps state bounded and results independent of batch boundaries."""

import json
import random
from datetime import timedelta
from itertools import accumulate
from types import SimpleNamespace

import pyarrow as pa
import pytest

from tests.stage import StreamingHarness
from tests.support import at, make_df, pages, posts, record, rows
from tonewatch import schemas
from tonewatch.cli import main
from tonewatch.functions.times import DAY, HOUR
from tonewatch.sources.batch_table import BatchTable
from tonewatch.streaming import recent
from tonewatch.streaming.authors import ClosedSessions, NegativeStreaks
from tonewatch.streaming.dedupe import DedupedResults
from tonewatch.streaming.expiry import Expiry
from tonewatch.streaming.links import SharedLinks
from tonewatch.streaming.posts import CurrentPosts
from tonewatch.streaming.runtime import start_stateful_query
from tonewatch.streaming.totals import DailyWordCloud

EVENT_SCHEMA = "key string, turn bigint, seq bigint, mark string, arrived_at timestamp"


def state_rows(query) -> list[int]:
    return [state.numRowsTotal for state in query.lastProgress.stateOperators]


def test_recent_records_with_expiry_match_sequential_reference(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(recent, "SLICE_TURNS", 32)
    rng = random.Random(1)
    expiry = Expiry(6 * HOUR, lateness=2 * HOUR)
    keys = ["hot"] * 10 + ["warm"] * 4 + [*"abcd"]
    events = [
        {
            "key": rng.choice(keys),
            "turn": seq,
            "seq": seq,
            "mark": rng.choice("xyz"),
            "arrived_at": at(hours=seq // 2 - rng.randrange(3)),
        }
        for seq in range(600)
    ]
    history, last_seen, expected = {}, {}, []
    for event in events:
        key = event["key"]
        if key not in last_seen or event["arrived_at"] - last_seen[key] > expiry.after:
            history[key] = []
        key_history, last_seen[key] = history[key], event["arrived_at"]
        if not key_history or event["mark"] != key_history[0]["mark"]:
            key_history.insert(0, event)
            expected.append(([entry["seq"] for entry in key_history[:3]],))

    harness = StreamingHarness(spark, tmp_path, EVENT_SCHEMA)
    table = BatchTable(spark, harness.output, "seq array<bigint>")

    def start(stream, checkpoint, available_now):
        windows_df = recent.with_recent_records(
            stream, "key", ["seq"], 2, "mark", expiry
        )
        seqs_df = windows_df.select("recent.seq")
        return start_stateful_query(
            seqs_df, table.append, checkpoint, available_now, "append"
        )

    for batch in (events[:251], events[251:]):
        harness.add(make_df(spark, EVENT_SCHEMA, *rng.sample(batch, len(batch))))
        harness.run(SimpleNamespace(start=start))
        harness.lose_last_commit()
    assert rows(table.read()) == expected


def test_dedupe_evicts_expired_ids_and_keeps_late_records(spark, lexicon, tmp_path):
    harness = StreamingHarness(spark, tmp_path)
    job = DedupedResults(spark, harness.output, lexicon, expiry=Expiry(DAY))

    def make_record(seq: int, message_id: str, **offset) -> dict:
        return record(seq, {"id": message_id, "text": "good"}, at(**offset))

    old_records = [make_record(seq, f"old {seq}", hours=-1) for seq in range(100)]
    harness.log(
        *old_records, make_record(100, "edge"), make_record(101, "clock", hours=25)
    )
    assert state_rows(harness.run(job)) == [2]
    # The first record is at both the lateness and deduplication limits. The rest are far too late.
    harness.log(
        make_record(102, "edge", hours=24),
        make_record(103, "old 0"),
        make_record(104, "old 0"),
    )
    harness.run(job)
    assert rows(job.read(), "seq") == [(seq,) for seq in [*range(102), 103]]


def test_inactivity_gap_resets_streak(spark, lexicon_table, tmp_path):
    harness = StreamingHarness(spark, tmp_path)
    lexicon_path = str(tmp_path / "lexicon")
    lexicon_table.write.parquet(lexicon_path)
    events = [
        (0, "kim"),
        (0, "lee"),
        (2, "kim"),
        (2, "lee"),
        (4, "kim"),
        (5, "lee"),
        (6, "lee"),
    ]
    harness.log(
        *[
            record(seq, {"id": seq, "user_id": author, "text": "bad"}, at(hours=hour))
            for seq, (hour, author) in enumerate([*events, (7, "lee")], 1)
        ]
    )
    args = [
        "--log",
        harness.feeds[0].path,
        "--output",
        harness.output,
        "--lexicon",
        lexicon_path,
    ]
    main([*"live streaks --forget-after 2 --start earliest --once".split(), *args])
    alerts_df = BatchTable(spark, f"{harness.output}/table/alerts").read()
    assert rows(alerts_df, "user_id", "first_seq", "alert_seq") == [
        ("kim", 1, 5),
        ("lee", 6, 8),
    ]


def test_link_state_is_evicted_once_no_join_match_is_possible(spark, lexicon, tmp_path):
    harness = StreamingHarness(spark, tmp_path, schemas.POST, schemas.TWEET_PAGE)
    url = "https://news.example/1"
    job = SharedLinks(spark, harness.output, lexicon, salts=1, expiry=Expiry(DAY))

    def run_poll(
        day: int, post_days: dict[str, int], tweet_days: dict[int, int]
    ) -> list[int]:
        """Process one poll of both feeds, given the creation day of each post and tweet."""
        listing = [
            {"id": post_id, "url": url, "created_utc": at(days=created_day).timestamp()}
            for post_id, created_day in post_days.items()
        ]
        tweets = [
            {"id": n, "text": url, "created_at": at(days=d)}
            for n, d in tweet_days.items()
        ]
        harness.add(
            posts(spark, *[{**post, "fetched_at": at(days=day)} for post in listing]), 0
        )
        harness.add(pages(spark, tweets, fetched_at=at(days=day)), 1)
        return state_rows(harness.run(job))

    # DST starts on day 27 in the session time zone and must not shorten the 24-hour window.
    run_poll(27, {"p": 27, "stale": 20, "ahead": 900}, {1: 27, 8: 20, 9: 900})
    run_poll(28, {"p": 27, "q": 27}, {1: 27, 2: 28})
    assert sorted(run_poll(40, {"r": 40}, {3: 40})) == [1, 1, 3]
    pairs = [("p", 1, 0), ("p", 2, 86400), ("q", 1, 0), ("q", 2, 86400), ("r", 3, 0)]
    assert rows(job.read(), "post_id", "tweet_id", "delay_seconds") == pairs


def test_word_cloud_persists_after_daily_counts_expire(spark, stop_words, tmp_path):
    harness = StreamingHarness(spark, tmp_path)
    job = DailyWordCloud(spark, harness.output, stop_words, size=1, expiry=Expiry(DAY))

    def run_batch(*texts: tuple[int, str]) -> list[int]:
        harness.log(
            *[record(hour, {"text": text}, at(hours=hour)) for hour, text in texts]
        )
        return state_rows(harness.run(job))

    assert run_batch((0, "the rain"), (1, "rain wind"), (48, "sun")) == [3]
    # These records arrive at the lateness limit and promote a new word into the cloud.
    assert run_batch((23, "wind"), (23, "wind")) == [3]
    assert run_batch((240, "snow")) == [1]
    harness.lose_last_commit()
    assert run_batch(*[(2, "rain")] * 5) == [1]
    top_words = [(0, "wind", 3), (2, "sun", 1), (10, "snow", 1)]
    expected = [(at(days=day).date(), word, docs, 1) for day, word, docs in top_words]
    assert rows(job.read()) == expected


def test_post_seen_again_after_expiry_retains_history(spark, lexicon, tmp_path):
    harness = StreamingHarness(spark, tmp_path, schemas.POST)
    job = CurrentPosts(spark, harness.output, lexicon, Expiry(DAY))

    def run_batch(*polls: tuple[str, int, int]) -> list[int]:
        listing = [
            {
                "id": post_id,
                "fetched_at": at(hours=hour),
                "listing_rank": rank,
                "score": hour,
            }
            for post_id, hour, rank in polls
        ]
        harness.add(posts(spark, *listing))
        return state_rows(harness.run(job))

    assert run_batch(("p", 5, 4), ("p", 5, 4), ("p", 30, 6), ("q", 48, 9)) == [3]
    assert run_batch(("p", 23, 2), ("r", 500, 1)) == [1]
    harness.lose_last_commit()
    job.table.compact()
    assert run_batch(("p", 501, 8)) == [2]
    assert rows(job.read(), "id", "score", "first_seen", "last_seen", "best_rank") == [
        ("p", 501, at(hours=5), at(hours=501), 2),
        ("q", 48, at(hours=48), at(hours=48), 9),
        ("r", 500, at(hours=500), at(hours=500), 1),
    ]


def test_closed_sessions_match_sequential_reference(spark, tmp_path):
    rng = random.Random(2)
    expiry = Expiry(2 * HOUR, lateness=HOUR)
    authors = ["hot"] * 6 + ["warm"] * 3 + ["a", "b", "deleted", None]
    results = []
    for seq in range(600):
        arrival = 10 * (seq // 2 - rng.randrange(7))
        age = rng.choice([0, 0, 10, 30, 120, -120, 130, -900_000, None])
        results.append(
            {
                "arrived_at": at(minutes=arrival),
                "timestamp": None if age is None else at(minutes=arrival - age),
                "user_id": rng.choice(authors),
                "sentiment": rng.choice(["positive", "negative", "neutral"]),
            }
        )
    valid_events = [
        (result["user_id"], result["timestamp"], result["sentiment"])
        for result in results
        if result["user_id"] not in ("deleted", None) and result["timestamp"]
        if abs(result["arrived_at"] - result["timestamp"]) <= expiry.after
    ]
    sessions = []
    for author, event_time, sentiment in sorted(valid_events):
        if (
            not sessions
            or sessions[-1][0] != author
            or event_time - sessions[-1][2] > HOUR / 2
        ):
            sessions.append((author, event_time, event_time, 0, 0, 0))
        _, start, _, docs, n_pos, n_neg = sessions.pop()
        n_pos = n_pos + (sentiment == "positive")
        n_neg = n_neg + (sentiment == "negative")
        sessions.append((author, start, event_time, docs + 1, n_pos, n_neg))

    harness = StreamingHarness(spark, tmp_path, schemas.LOGGED_RESULT)
    job = ClosedSessions(spark, harness.output, expiry)
    open_session_event = {
        "arrived_at": at(days=9),
        "timestamp": at(days=9),
        "user_id": "hot",
    }
    for batch in (
        results[:251],
        results[251:400],
        [*results[400:], open_session_event],
    ):
        harness.add(make_df(spark, schemas.LOGGED_RESULT, *batch))
        query = harness.run(job)
        harness.lose_last_commit()
    assert rows(job.read()) == sessions
    assert state_rows(query) == [1]


def test_sessions_are_merged_before_shuffle(spark, tmp_path, capsys):
    harness = StreamingHarness(spark, tmp_path, schemas.LOGGED_RESULT)
    harness.add(make_df(spark, schemas.LOGGED_RESULT, {"user_id": "kim"}))
    harness.run(ClosedSessions(spark, harness.output, Expiry(HOUR))).explain()
    plan = capsys.readouterr().out
    assert "MergingSessions" in plan.split("Exchange")[-1]
    assert "Pandas" not in plan and "Arrow" not in plan


def test_sessions_command_writes_only_closed_sessions(spark, tmp_path):
    harness = StreamingHarness(spark, tmp_path, schemas.LOGGED_RESULT)
    events = [
        {"arrived_at": at(minutes=m), "timestamp": at(minutes=m)} for m in (0, 30, 600)
    ]
    harness.add(
        make_df(
            spark, schemas.LOGGED_RESULT, *events, user_id="kim", sentiment="negative"
        )
    )
    args = ["--results", harness.feeds[0].path, "--output", harness.output]
    main([*"live sessions --forget-after 1 --once".split(), *args])
    stored_df = BatchTable(spark, f"{harness.output}/table").read()
    assert rows(stored_df) == [("kim", at(), at(minutes=30), 2, 0, 2)]


def test_rejects_invalid_or_unsupported_expiry(spark, tmp_path):
    with pytest.raises(ValueError, match="negative"):
        Expiry(DAY, lateness=timedelta(seconds=-1))
    with pytest.raises(SystemExit, match="only for dedupe"):
        main(["live", "dashboard", "--forget-after", "1", "--output", str(tmp_path)])


def test_ids_share_state_rows_and_expire_independently(
    spark, lexicon, tmp_path, monkeypatch
):
    monkeypatch.setattr(recent, "STATE_GROUPS", 4, raising=False)
    harness = StreamingHarness(spark, tmp_path)
    job = DedupedResults(spark, harness.output, lexicon, expiry=Expiry(DAY))

    def make_records(start: int, id_prefix: str, hour: int) -> list[dict]:
        messages = [{"id": f"{id_prefix} {n}", "text": "good"} for n in range(50)]
        return [
            record((start + n) << 20, messages[n], at(hours=hour)) for n in range(50)
        ]

    harness.log(*make_records(0, "old", 0), *make_records(50, "new", 30))
    assert state_rows(harness.run(job)) == [4]
    groups = rows(
        spark.read.load(harness.checkpoint, "statestore"), "value.groupState.keys"
    )
    state_keys = {key for (keys,) in groups for key in json.loads(keys)}
    assert state_keys == {f"key new {n}" for n in range(50)}
    harness.log(*make_records(100, "old", 31), *make_records(150, "new", 31))
    harness.run(job)
    assert rows(job.read(), "seq") == [(n << 20,) for n in range(150)]


def test_streak_state_stays_bounded_across_many_slices(
    spark, lexicon, tmp_path, monkeypatch
):
    monkeypatch.setattr(recent, "SLICE_GROUPS", 3, raising=False)
    monkeypatch.setattr(recent, "STATE_GROUPS", 2, raising=False)
    harness = StreamingHarness(spark, tmp_path)
    job = NegativeStreaks(spark, harness.output, lexicon, expiry=Expiry(DAY))
    # One record per slice, assigned round-robin to 30 authors.
    records = [
        record(
            n << 20,
            {"id": n, "user_id": f"author {n % 30}", "text": "bad"},
            at(minutes=n),
        )
        for n in range(150)
    ]
    for batch in (records[:70], records[70:]):
        harness.log(*batch)
        assert state_rows(harness.run(job)) == [2]
    alerts = [(n << 20, (n + 60) << 20) for n in range(30)]
    assert rows(job.read(), "first_seq", "alert_seq") == alerts


def test_hot_key_in_sparse_log_has_bounded_rows_per_state_update(
    spark, lexicon, tmp_path, monkeypatch
):
    original_update = recent._across_slices_of_group

    def checked_update(group, frames, state, **options):
        frames = list(frames)
        assert sum((frame["route"] == "key kim").sum() for frame in frames) <= 3
        return original_update(group, iter(frames), state, **options)

    monkeypatch.setattr(recent, "_across_slices_of_group", checked_update)
    monkeypatch.setattr(recent, "STRETCH_SLICES", 128, raising=False)
    harness = StreamingHarness(spark, tmp_path)
    job = NegativeStreaks(spark, harness.output, lexicon, expiry=Expiry(DAY))
    # One record per slice; every fifth record resets the negative streak.
    messages = [
        {"id": n, "user_id": "kim", "text": "bad" if n % 5 else "good"}
        for n in range(300)
    ]
    harness.log(
        *[record(n << 16, message, at(minutes=n)) for n, message in enumerate(messages)]
    )
    harness.run(job)
    alerts = [((n + 1) << 16, (n + 3) << 16) for n in range(0, 300, 5)]
    assert rows(job.read(), "first_seq", "alert_seq") == alerts


@pytest.mark.parametrize("depth", [1, 2, 3])
@pytest.mark.parametrize("slice_turns", [1, 3, 20])
def test_merged_slice_windows_match_sequential_reference(depth, slice_turns):
    rng, max_gap = random.Random(depth), 10
    arrivals = list(
        accumulate(rng.choices([-1, 1, max_gap, max_gap + 1], [3, 20, 1, 1], k=2000))
    )
    markers = rng.choices(["x", "y", None], [3, 3, 1], k=2000)
    seqs = list(range(2000))
    history, expected = [], []
    for seq, marker in enumerate(markers):
        if seq and arrivals[seq] - arrivals[seq - 1] > max_gap:
            history = []
        if not history or marker is None or marker != markers[seq - 1]:
            history.insert(0, seq)
            expected.append(history[: depth + 1])

    log = {"key": ["bot"] * 2000, "turn": seqs, "seq": seqs, "mark": markers}
    log |= {"values": list(map(str, seqs)), "arrival": arrivals}
    sliced = recent._compute_slice_windows(
        pa.table(log), depth, max_gap, slice_turns
    ).to_pylist()
    rng.shuffle(sliced)
    grouped_slices = pa.Table.from_pylist(
        [{**row, "slice": row["slice"] // 7} for row in sliced]
    )
    entries = recent._merge_slices(grouped_slices, depth, max_gap).to_pylist()
    key_entries = [row["entry"] for row in entries if row["route"] == "key bot"]
    windows = [row["entry"] for row in entries if row["route"].startswith("slice ")]
    windows += recent._update_history((None, [], 0), key_entries, depth, max_gap)[1]
    assert sorted(map(json.loads, windows)) == expected
