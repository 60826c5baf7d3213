"""Tests for streaming query progress metrics."""

import json
import time

import pytest
from pyspark.errors import StreamingQueryException

from tests.stage import StreamingHarness
from tests.support import record, rows
from tonewatch.sources.message_log import FolderLog
from tonewatch.streaming.progress import (
    ScoringProgress,
    read_events,
    read_progress,
    recording_events,
)
from tonewatch.streaming.scoring import ResultStore, start_scoring
from tonewatch.streaming.totals import DailyWordCloud


def test_progress_has_one_row_per_batch_after_crash_recovery(spark, lexicon, tmp_path):
    harness = StreamingHarness(spark, tmp_path)
    path = str(tmp_path / "progress")
    harness.log(record(1, {"text": "good"}), record(9, None))
    harness.log(
        record(3, {"text": "bad"}), record(4, {"timestamp": "?"}), record(5, {})
    )
    harness.log()
    harness.log(record(6, {"text": "good"}))
    log = FolderLog(spark, harness.feeds[0].path)
    store = ResultStore(spark, harness.output)
    progress_row_counts = []

    def run_scoring(crash_at_seq: int | None) -> None:
        progress = ScoringProgress(path, log, store)

        def handle_report(report):
            progress.record(report)
            progress_row_counts.append(read_progress(spark, path).count())
            assert report.last_seq != crash_at_seq, "power cut"

        records = log.stream(harness.checkpoint, "earliest", maxFilesPerTrigger="1")
        with recording_events(spark, path):
            start_scoring(
                records,
                lexicon,
                store,
                harness.checkpoint,
                True,
                on_report=handle_report,
            ).awaitTermination()

    assert rows(read_progress(spark, path)) == []
    with pytest.raises(StreamingQueryException, match="power cut"):
        run_scoring(crash_at_seq=5)
    run_scoring(crash_at_seq=None)

    metrics_df = read_progress(spark, path).filter("duration_ms > 0")
    columns = (
        "batch_no",
        "found",
        "positive",
        "errors",
        "last_seq",
        "stored_total",
        "backlog",
    )
    assert rows(metrics_df, *columns) == [
        (1, 2, 1, 0, 9, 2, 4),
        (2, 3, 0, 1, 5, 4, 1),
        (4, 1, 1, 0, 6, 5, 0),
    ]
    assert progress_row_counts == [1, 2, 2, 3] and store.results.read().count() == 5
    events_df = read_events(spark, path).filter("trigger_ms > 0 AND waited_ms > 0")
    assert rows(events_df, "batch_no", "rows_read", "state_rows") == [
        (1, 2, 0),
        (2, 3, 0),
        (4, 1, 0),
    ]


def test_backlog_scans_only_unprocessed_files(spark, tmp_path):
    harness = StreamingHarness(spark, tmp_path)
    harness.log(record(1, {}))
    # Corrupt the file so that any attempt to read it fails.
    next(tmp_path.glob("feed-0/batch=*/*.parquet")).write_text("not Parquet")
    harness.backdate_last_load(days=2)
    harness.log(record(2, {}), record(3, {}))
    yesterday_ms = round(1000 * (time.time() - 86400))
    assert FolderLog(spark, harness.feeds[0].path).backlog((yesterday_ms, 1)) == 2


def test_streaming_job_reports_state_metrics(spark, stop_words, tmp_path):
    harness = StreamingHarness(spark, tmp_path)
    path = str(tmp_path / "progress")
    with recording_events(spark, path):
        for seq, text in enumerate(["x y z", "z"]):
            harness.log(record(seq, {"text": text}))
            harness.run(DailyWordCloud(spark, harness.output, stop_words))
    events_df = read_events(spark, path)
    assert rows(events_df, "batch_no", "state_rows", "state_rows_updated") == [
        (1, 3, 3),
        (2, 3, 1),
    ]


def test_kafka_backlog_is_computed_from_offsets(spark, tmp_path):
    # Synthetic progress event in the format reported by Spark's Kafka source.
    source = {
        "endOffset": {"t": {"0": 5, "1": 7}},
        "latestOffset": {"t": {"0": 9, "1": 8}},
    }
    payloads = {
        "events": {"id": "query", "batchId": 0, "sources": [source]},
        "batches": {"query_id": "query", "batch_no": 1, "found": 12},
    }
    for folder, payload in payloads.items():
        (tmp_path / folder).mkdir()
        (tmp_path / folder / "query-0.json").write_text(json.dumps(payload))
    assert rows(read_progress(spark, str(tmp_path)), "found", "backlog") == [(12, 5)]
