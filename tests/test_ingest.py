"""Tests for ingesting polled data and landed JSON lines into the message log."""

import json

from tests.support import START, at, pages, posts, rows
from tonewatch.jobs.ingest import (
    forum_feed,
    ingest_files,
    read_published_messages,
    run_ingest,
    tweet_feed,
)
from tonewatch.jobs.landing import load_posts, load_tweets
from tonewatch.operators.ingest import (
    forum_messages,
    create_topic_table,
    tweet_messages,
)
from tonewatch.sources.landed import read_lines
from tonewatch.sources.message_log import FolderLog
from tonewatch.streaming.ingest import ScheduledIngest

VALID_POST = {
    "id": "p",
    "subreddit": "movies",
    "title": "A long enough title",
    "created_utc": 1707696000,
    "listing_rank": 1,
    "fetched_at": "2024-02-12T00:00:00Z",
}


def land(landing_dir, file_name: str, *lines: dict | str) -> str:
    landing_dir.mkdir(exist_ok=True)
    serialized_lines = [
        line if isinstance(line, str) else json.dumps(line) for line in lines
    ]
    (landing_dir / file_name).write_text("\n".join(serialized_lines))
    return str(landing_dir)


def test_post_text_is_concatenated_filtered_by_trimmed_length_and_truncated(spark):
    posts_df = posts(
        spark,
        {"id": "a", "title": "0123456789", "selftext": ""},
        {"id": "b", "title": "0123456789", "selftext": " "},
        {"id": "c", "title": "\u2003 012345678\n"},
        {"id": "d", "title": "Hi", "selftext": "😊" * 2000},
        {"id": "e", "subreddit": "Movies"},
    )
    assert rows(forum_messages(posts_df), "id", "text") == [
        ("reddit_a", "0123456789"),
        ("reddit_b", "0123456789  "),
        ("reddit_d", "Hi " + "😊" * 997),
    ]


def test_limit_applies_after_deduplication_and_before_length_filter(spark):
    listing = [{"id": f"{rank:02d}", "listing_rank": rank} for rank in range(1, 12)]
    listing[2]["title"] = "short"
    message_ids = [
        id_ for (id_,) in rows(forum_messages(posts(spark, *listing, *listing)), "id")
    ]
    assert message_ids == [f"reddit_{rank:02d}" for rank in range(1, 11) if rank != 3]


def test_invalid_post_timestamp_does_not_fail_batch(spark):
    posts_df = posts(
        spark,
        {"id": "a", "created_utc": 1704067200.5, "author": ""},
        {
            "id": "b",
            "created_utc": float("inf"),
            "subreddit": "gaming",
            "author": "kim",
        },
    )
    assert rows(forum_messages(posts_df), "id", "timestamp", "user_id") == [
        ("reddit_a", "2024-01-01T00:00:00.500000", "deleted"),
        ("reddit_b", None, "kim"),
    ]


def test_unreadable_listing_files_are_skipped_and_reported(spark, tmp_path):
    posts(spark, {"id": "a"}).write.parquet(str(tmp_path / "movies"))
    land(
        tmp_path / "gaming",
        "poll.parquet",
        "deliberately not Parquet, made up for the test",
    )
    spark.sql("SELECT 'many' AS score").write.parquet(str(tmp_path / "wrong [types]"))
    log = FolderLog(spark, str(tmp_path / "_log"))
    report = ingest_files(spark, forum_feed(), str(tmp_path), log, "run")
    assert rows(read_published_messages(forum_feed(), log), "id") == [("reddit_a",)]
    assert sorted(path.split("/")[-2] for path in report.damaged) == [
        "gaming",
        "wrong [types]",
    ]


def test_tweets_are_deduplicated_filtered_and_emitted_once_per_topic(spark):
    pages_df = pages(
        spark,
        [{"id": 1, "text": "an older copy about climate change"}, {"id": None}],
        None,
        [],
        [
            {
                "id": 1,
                "text": "Change the #Climate, mine cryptocurrency",
                "author_id": 0,
            },
            {"id": 2, "created_at": at(seconds=-1), "author_id": 5},
            {"id": 3, "is_retweet": None},
            {"id": 4, "lang": "de"},
            {"id": 5, "text": "climate changes"},
        ],
    )
    assert rows(
        tweet_messages(pages_df, create_topic_table(spark)),
        "id",
        "query",
        "timestamp",
        "user_id",
    ) == [
        ("twitter_1", "climate change", "2024-02-12T00:00:00", "unknown"),
        ("twitter_1", "cryptocurrency", "2024-02-12T00:00:00", "unknown"),
        ("twitter_2", "climate change", "2024-02-11T23:59:59+00:00", "5"),
    ]


def test_published_json_omits_poll_time_and_retry_is_idempotent(spark, tmp_path):
    log = FolderLog(spark, str(tmp_path / "new" / "log"))
    tweets = tweet_feed(create_topic_table(spark, ["climate"]), limit=1)
    assert run_ingest(forum_feed(), posts(spark, {"id": "a"}), log, "first") == 1
    assert run_ingest(forum_feed(), posts(spark, {"id": "a"}), log, "first") == 0
    assert run_ingest(tweets, pages(spark, None), log, "empty") == 0
    assert run_ingest(tweets, pages(spark, [{"id": 1}, {"id": 2}]), log, "second") == 1

    (first_seq, post), (second_seq, tweet) = rows(log.read(), "seq", "value")
    assert first_seq < second_seq
    assert json.loads(post) == {
        "id": "reddit_a",
        "text": "A long enough title",
        "source": "reddit",
        "subreddit": "movies",
        "timestamp": "2024-02-12T00:00:00",
        "user_id": "deleted",
        "score": None,
        "num_comments": None,
        "url": None,
    }
    assert json.loads(tweet)["id"] == "twitter_2" and json.loads(tweet)["metrics"] == {}


def test_invalid_post_lines_are_quarantined_with_reason(spark, tmp_path):
    # Synthetic, intentionally invalid lines, keyed by expected quarantine reason.
    invalid = {
        "not one complete JSON object": "<html>502</html>",
        "id is missing or invalid": {**VALID_POST, "id": 5},
        "created_utc is missing or invalid": {**VALID_POST, "created_utc": "12"},
        "score has the wrong type": {**VALID_POST, "score": 1.0},
        "listing_rank has the wrong type": {**VALID_POST, "listing_rank": 2**40},
        "fetched_at is missing or invalid": {
            **VALID_POST,
            "fetched_at": "2024-02-30T00:00:00",
        },
    }
    landing_dir = land(
        tmp_path / "in",
        "poll.jsonl",
        *invalid.values(),
        "  ",
        {**VALID_POST, "url": None, "x": 1},
    )
    tables = load_posts(read_lines(spark, landing_dir), str(tmp_path / "out"), "first")

    assert rows(tables.loaded.read(), "id", "created_utc", "fetched_at") == [
        ("p", 1707696000.0, START)
    ]
    assert rows(tables.quarantine.read(), "reason", "file_name", "line") == sorted(
        (reason, "poll.jsonl", line if isinstance(line, str) else json.dumps(line))
        for reason, line in invalid.items()
    )


def test_tweet_response_is_loaded_atomically(spark, tmp_path):
    base_response = {"fetched_at": "2024-02-12T00:00:00Z"}
    mistyped_tweet = {
        "id": 2**63 - 1,
        "text": 5,
        "public_metrics": {"like_count": 1, "odd": "2"},
    }
    bad_data = [
        "unavailable",
        "",
        {"id": 1},
        [{"id": 1}, {"id": "2"}],
        [None],
        [3],
        [[{"id": 1}]],
    ]
    landing_dir = land(
        tmp_path / "in",
        "poll.jsonl",
        {**base_response, "data": [mistyped_tweet]},
        {**base_response, "data": []},
        base_response,
        *[{**base_response, "data": data} for data in bad_data],
    )
    tables = load_tweets(read_lines(spark, landing_dir), str(tmp_path / "out"), "first")

    assert rows(tables.loaded.read(), "position", "id", "text", "public_metrics") == [
        (0, 2**63 - 1, None, [("like_count", 1), ("odd", None)])
    ]
    assert tables.quarantine.read().count() == len(bad_data)


def test_scheduled_runs_publish_each_poll_once(spark, tmp_path):
    log = FolderLog(spark, str(tmp_path / "log"))
    later = {**VALID_POST, "fetched_at": "2024-02-12T00:15:00Z"}
    unmonitored = {
        **VALID_POST,
        "subreddit": "cooking",
        "fetched_at": "2024-02-12T00:30:00Z",
    }

    def run(run_name: str) -> int:
        ingest = ScheduledIngest(spark, log, str(tmp_path / "state"))
        return ingest.run(forum_feed(), str(tmp_path / "in"), run_name, "json").sent

    assert run("before anything has landed") == 0
    land(tmp_path / "in", "1.jsonl", VALID_POST, "cut")
    assert (run("first"), run("first")) == (1, 0)
    land(
        tmp_path / "in", "2.jsonl", VALID_POST, later, {**later, "id": "q"}, unmonitored
    )
    assert run("second") == 2

    restored_ingest = ScheduledIngest(spark, log, str(tmp_path / "state"))
    assert log.read().count() == 3
    assert rows(restored_ingest.quarantine().read(), "line") == [("cut",)]
    assert rows(restored_ingest.sent_per_run()) == [
        ("first", "reddit", 1),
        ("second", "reddit", 2),
    ]
    assert rows(restored_ingest.sent_per_poll(), "fetched_at", "messages") == [
        (START, 1),
        (at(minutes=15), 2),
        (at(minutes=30), 0),
    ]
