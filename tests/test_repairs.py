"""Tests for reconciling a result table with the log and rescoring failed records."""

import pytest
from pyspark.sql.functions import isnotnull

from tests.support import START, at, documents, make_log_records, rows
from tonewatch import schemas
from tonewatch.jobs.reconcile import reconcile_results
from tonewatch.jobs.rescore import ErrorRetry, RescoreReport
from tonewatch.jobs.store import DailyRollup
from tonewatch.scoring.model import ModelScorer
from tonewatch.sources.result_table import ResultTable
from tonewatch.streaming.scoring import ResultStore, store_batch


class SpyScorer:
    """Scorer wrapper that records the non-null texts passed to it."""

    def __init__(self, scorer):
        self.scorer, self.texts = scorer, []

    def predict(self, df, text):
        self.texts += [value for (value,) in rows(df.filter(isnotnull(text)), text)]
        return self.scorer.predict(df, text)


def test_reconcile_scores_missing_records_and_removes_duplicates(
    spark, lexicon, tmp_path
):
    log_df = make_log_records(
        spark,
        {"text": "good, skipped"},
        b"not json",
        {"id": "a", "text": "polled twice"},
        {"id": "a", "text": "polled twice"},
        {"text": "replayed"},
        {"text": "bad time", "timestamp": "?"},
        {"text": "erased", "user_id": "kim"},
        {"text": "outside the audit"},
    )
    store = ResultStore(spark, str(tmp_path), "reconciled")
    scorer = SpyScorer(lexicon)
    for load_id, condition in (("a", "seq IN (3, 4, 5, 6, 8)"), ("b", "seq IN (5, 8)")):
        store_batch(log_df.filter(condition), lexicon, store, load_id)

    def reconcile():
        return reconcile_results(
            log_df.filter("seq < 8"), store, scorer, erased_authors=["kim"]
        )

    assert [finding for _, finding in rows(reconcile().findings)] == [
        "missing",
        "missing",
        "ok",
        "ok",
        "doubled",
        "rejected",
        "erased",
    ]
    assert [seq for (seq,) in rows(spark.table("reconciled"), "seq")] == [
        1,
        2,
        3,
        4,
        5,
        8,
        8,
    ]
    reconciled_version = store.results.current()
    assert reconcile().counts == {"ok": 5, "rejected": 1, "erased": 1}
    assert store.results.current() == reconciled_version and scorer.texts == [
        "good, skipped"
    ]


@pytest.mark.parametrize("crash", [None, "rollup", "results"])
def test_rescoring_errors_updates_results_and_rollup(
    spark, tmp_path, monkeypatch, crash
):
    def predict(texts):
        return [("POSITIVE", 0.75 / (text != "hopeless")) for text in texts]

    stored_df = documents(
        spark,
        {"id": "a", "text": "fine now", "timestamp": START},
        {
            "id": "a",
            "text": "never failed",
            "timestamp": START,
            "sentiment": "positive",
        },
        {"text": "hopeless", "timestamp": at(days=1), "confidence": 0.25},
        {"text": " ", "source": None},
        sentiment="error",
        confidence=0.25,
    )
    results = ResultTable(spark, str(tmp_path / "results"), schemas.DOCUMENT)
    rollup = DailyRollup(spark, str(tmp_path / "rollup"))
    results.append(stored_df, "all")
    rollup.merge(stored_df, "all")
    retry = ErrorRetry(results, rollup, str(tmp_path / "corrections"))
    scorer = SpyScorer(ModelScorer(lambda: predict))
    if crash:
        patch_target = {"rollup": (rollup, "merge"), "results": (results, "rewrite")}[
            crash
        ]
        with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
            patch.setattr(*patch_target, lambda *_, **__: 1 / 0)
            retry.run(scorer)
    else:
        assert retry.run(scorer) == RescoreReport(recovered=2, still_failing=1)
    assert retry.run(scorer) == RescoreReport(recovered=0, still_failing=1)

    assert scorer.texts == ["fine now", "hopeless", "hopeless"]
    assert rows(results.read(), "doc_no", "sentiment", "confidence") == [
        (1, "positive", 0.75),
        (2, "positive", 0.25),
        (3, "error", 0.0),
        (4, "neutral", 0.0),
    ]
    assert rows(rollup.read()) == [
        (None, None, "neutral", 1, 0.0),
        (START.date(), "reddit", "positive", 2, 0.5),
        (at(days=1).date(), "reddit", "error", 1, 0.0),
    ]
    assert rows(retry.recovered()) == [(1,), (4,)]
