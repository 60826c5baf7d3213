"""Tests for the Kafka message log, using a fake connector."""

from collections import Counter
from unittest.mock import MagicMock

import pytest

from tests.support import START, at, make_log_records, physical_plan, rows
from tests.topic import FakeTopic, register_connector
from tonewatch.jobs.backfill import DailyResults
from tonewatch.sources.message_log import FolderLog, KafkaLog, open_log
from tonewatch.streaming.dedupe import DedupedResults
from tonewatch.streaming.resends import deduplicate_publications
from tonewatch.streaming.scoring import ResultStore, start_scoring


@pytest.fixture(scope="module", autouse=True)
def connector(spark):
    register_connector(spark)


@pytest.fixture
def topic(spark, tmp_path):
    return FakeTopic(spark, tmp_path / "broker")


def test_open_log_selects_backend_from_uri(spark):
    log = open_log(spark, "kafka://a:9092,b:9092/messages")
    assert (log.connection["kafka.bootstrap.servers"], log.topic) == (
        "a:9092,b:9092",
        "messages",
    )
    assert isinstance(open_log(spark, "hdfs://cluster/log"), FolderLog)


def test_read_converts_kafka_records_to_log_records(spark, topic):
    for partition, publication_id in (
        (1, None),
        (0, "load/x/1"),
        (0, None),
        (2, "load/x/1"),
    ):
        topic.add(partition, START, {}, publication_id)
    records_df = topic.log.read()
    assert records_df.columns == ["seq", "arrived_at", "value"]
    assert rows(records_df) == [(seq, START, b"{}") for seq in (0, 1, 1 << 16)]
    assert topic.options() == {
        "kafka.bootstrap.servers": str(topic.folder),
        "subscribe": "messages",
        "startingoffsets": "earliest",
        "failondataloss": "false",
        "includeheaders": "true",
        "minpartitions": str(spark.sparkContext.defaultParallelism),
    }


def test_stream_defaults_to_latest_offsets(spark):
    mock_spark = MagicMock()
    KafkaLog(mock_spark, "broker:9092", "messages").stream(
        "checkpoint", maxOffsetsPerTrigger="10"
    )
    options = mock_spark.readStream.load.call_args.kwargs
    assert (options["format"], options["startingOffsets"]) == ("kafka", "latest")
    assert (options["failOnDataLoss"], options["maxOffsetsPerTrigger"]) == (
        "false",
        "10",
    )


def test_publish_omits_key_and_reuses_header_on_retry(spark, topic):
    for load_id in ("load", "load", "other"):
        assert (
            topic.log.publish(make_log_records(spark, {}, {}).select("value"), load_id)
            == 2
        )
    assert [list(message) for message in topic.sent()] == [["value", "headers"]] * 6
    header_counts = Counter(message["headers"][0]["value"] for message in topic.sent())
    attempts = sorted(
        (header.partition("/")[0], count) for header, count in header_counts.items()
    )
    assert attempts == [("load", 2), ("load", 2), ("other", 1), ("other", 1)]


def test_peek_fetches_only_earliest_retained_offsets(spark, tmp_path):
    topic = FakeTopic(spark, tmp_path, first_offsets=(700, 702, 9))
    assert rows(topic.log.peek()) == []
    for message_id in range(500):
        topic.add(0, START, {"id": message_id})
    topic.add(1, START, {"id": "alone"})

    preview_df = topic.log.peek()
    assert [divmod(seq, 1 << 16) for (seq,) in rows(preview_df, "seq")] == [
        (700, 0),
        (701, 0),
        (702, 0),
        (702, 1),
        (703, 0),
    ]
    assert set(topic.fetched()) == {
        (1, 702),
        *[(0, offset) for offset in range(700, 705)],
    }
    assert "hashpartitioning" not in physical_plan(preview_df)


def test_backfill_fetches_only_requested_date_range(spark, topic, lexicon, tmp_path):
    for timestamp in (
        at(),
        at(days=1, milliseconds=-1),
        at(days=1),
        at(hours=47),
        at(days=2),
    ):
        topic.add(0, timestamp, {"text": "good"})
    topic.add(1, at(), {})
    tuesday = at(days=1).date()

    store = DailyResults(spark, str(tmp_path / "days"))
    assert store.rebuild(
        topic.log.read(tuesday, tuesday), lexicon, tuesday, tuesday
    ) == [tuesday]
    assert rows(store.results(), "arrived_at") == [(at(days=1),), (at(hours=47),)]
    assert topic.fetched() == {(0, 2): 1, (0, 3): 1}
    assert topic.options()["startingoffsetsbytimestampstrategy"] == "latest"
    assert topic.log.read_offsets({0: 1, 1: 1, 2: 0}, {0: 4, 1: 1, 2: 0}).count() == 3


def test_late_resend_is_deduplicated_without_streaming_state(
    spark, topic, lexicon, tmp_path
):
    store = ResultStore(spark, str(tmp_path / "store"))
    checkpoint = tmp_path / "checkpoint"

    def run_scoring() -> list:
        records_df = topic.log.stream(str(checkpoint), "earliest")
        query = start_scoring(
            records_df, lexicon, store, str(checkpoint), available_now=True
        )
        query.awaitTermination()
        assert query.lastProgress.stateOperators == []
        return [message_id for (message_id,) in rows(store.results.read(), "id")]

    topic.add(0, START, {"id": "a"}, "monday/a/1")
    topic.add(1, START, {"id": "a"}, "monday/a/2")
    topic.add(2, at(seconds=5), {"id": "a"}, "monday/a/1")
    topic.add(2, at(seconds=5), {"id": "foreign"})
    assert run_scoring() == ["a", "a", "foreign"]

    for commit_file in checkpoint.glob("commits/*"):
        commit_file.unlink()
    for message_id, publication_id in (
        ("a", "monday/a/1"),
        ("b", "monday/b/1"),
        ("foreign", None),
    ):
        topic.add(0, at(days=2), {"id": message_id}, publication_id)
    run_scoring()
    assert run_scoring() == ["a", "a", "b", "foreign", "foreign"]


def test_skewed_partitions_are_ordered_by_time_and_deduplicated(
    spark, lexicon, tmp_path
):
    """One ID has texts a, b, b, a, then the second b is resent. Partition 0 has higher offsets."""
    topic = FakeTopic(spark, tmp_path / "broker", first_offsets=(900, 1, 0))
    for minute, (partition, text) in enumerate(
        [(0, "a"), (1, "b"), (0, "b"), (1, "a")]
    ):
        topic.add(
            partition, at(minutes=minute), {"id": "x", "text": text}, f"load/{minute}"
        )
    job = DedupedResults(spark, str(tmp_path / "out"), lexicon)
    for _ in range(2):
        records_df = deduplicate_publications(topic.log.stream("unused", "earliest"))
        records_df = records_df.withColumn("turn", topic.log.turn())
        job.start(
            records_df, str(tmp_path / "checkpoint"), available_now=True
        ).awaitTermination()
        assert [text for _, text in rows(job.read(), "arrived_at", "text")] == [
            "a",
            "b",
            "a",
        ]
        topic.add(0, at(days=2), {"id": "x", "text": "b"}, "load/2")
