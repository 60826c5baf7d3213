"""Tests for model training, calibration and evaluation on held-out data."""

import random

import pytest
from pyspark.sql.functions import avg, col

from tests.support import at, get_data_dir, documents, make_df, make_log_records, rows
from tonewatch import schemas
from tonewatch.jobs.training import distil_stored_labels, train_on_ratings
from tonewatch.operators.evaluation import (
    apply_calibration,
    fit_calibration,
    threshold_sweep,
)
from tonewatch.operators.results import score_records
from tonewatch.plans import models
from tonewatch.scoring.model import ModelScorer

PHRASES = {
    "positive": ["lovely", "not dire", "superb"],
    "negative": ["dire", "not lovely", "never superb"],
    "neutral": ["scheduled", "listed", "moved"],
}


def generate_labelled_texts(count: int, labels) -> list[tuple[str, str]]:
    rng = random.Random(3)
    sampled_labels = [rng.choice(labels) for _ in range(count)]
    return [
        (f"item {rng.randrange(50)} is {rng.choice(PHRASES[label])}", label)
        for label in sampled_labels
    ]


def test_model_trained_on_ratings_generalises_and_scores_log_records(spark, tmp_path):
    examples = [
        {"text": text, "rating": label, "fold": i % 5}
        for i, (text, label) in enumerate(generate_labelled_texts(400, list(PHRASES)))
    ]
    edge_cases = [
        {"text": None, "rating": "positive", "fold": 1},
        {"text": "lovely", "rating": None, "fold": 2},
        {"text": " ", "rating": None, "fold": 0},
        # If the held-out fold leaked into training, this label would dominate for "superb".
        *[{"text": "superb", "rating": "unheard", "fold": 0}] * 3,
    ]
    dataset = [
        {"example_id": n, **example}
        for n, example in enumerate([*edge_cases, *examples])
    ]
    run = train_on_ratings(
        make_df(spark, schemas.RATED_MESSAGE, *dataset), str(tmp_path)
    )

    assert run.scorer.labels == ["negative", "neutral", "positive"]
    assert run.accuracy == pytest.approx(80 / 83)
    assert rows(
        run.predictions.filter("example_id = 2"), "predicted", "confidence"
    ) == [("neutral", 0.0)]
    max_length_text = "x" * 512
    texts = [
        "It is not lovely",
        None,
        max_length_text,
        f"{max_length_text} dire",
        "x dire",
    ]
    log_df = make_log_records(spark, *[{"text": text} for text in texts])
    negated, blank, unknown, truncated, untruncated = [
        row[1:]
        for row in rows(
            score_records(log_df, run.scorer), "seq", "sentiment", "confidence"
        )
    ]
    assert negated[0] == untruncated[0] == "negative"
    assert blank == ("neutral", 0.0)
    assert truncated == unknown != untruncated


def test_training_without_labels_raises(spark, tmp_path):
    unrated_df = make_df(spark, schemas.RATED_MESSAGE, {"text": "lovely", "fold": 1})
    with pytest.raises(ValueError, match="labels"):
        train_on_ratings(unrated_df, str(tmp_path))


def test_distillation_trains_only_on_messages_before_cutoff(spark, tmp_path):
    train_rows = [
        {"text": text, "sentiment": label, "timestamp": at(days=-1)}
        for text, label in generate_labelled_texts(200, ["positive", "negative"])
    ]
    holdout_rows = [
        {"id": "a", "text": "dire", "sentiment": "negative"},
        {"id": "a", "text": "lovely", "sentiment": "positive"},
        {"text": "not lovely", "sentiment": "negative"},
        {"text": "superb", "sentiment": "neutral"},
        {"text": "superb", "sentiment": "positive", "timestamp": None},
        *[{"text": "dire", "sentiment": "positive"}] * 200,
    ]
    run = distil_stored_labels(
        documents(spark, *holdout_rows, *train_rows, timestamp=at()),
        at(),
        str(tmp_path),
    )
    assert rows(run.predictions, "doc_no", "predicted") == [
        (2, "positive"),
        (3, "negative"),
        *[(doc_no, "negative") for doc_no in range(6, 206)],
    ]
    assert run.accuracy == pytest.approx(2 / 202)


@pytest.mark.parametrize(
    ("plan", "truth"),
    [
        (models.train_sentiment_classifier, "rating"),
        (models.distil_archive_model, "stored"),
    ],
)
def test_held_out_accuracy_on_sample_data(spark, plan, truth):
    predictions = plan(spark, get_data_dir("sf0.01"))
    assert (
        predictions.agg(avg((col("predicted") == col(truth)).cast("int"))).first()[0]
        > 0.7
    )


def make_positive_stub_scorer():
    """Return a stub scorer that always predicts positive and parses the text as its score."""
    return ModelScorer(
        lambda: lambda batch: [("POSITIVE", float(text)) for text in batch]
    )


def rated(spark, *pairs):
    return make_df(
        spark, schemas.RATED_MESSAGE, *[{"text": t, "rating": r} for t, r in pairs]
    )


def test_calibration_pools_non_monotonic_bins_and_applies_to_results(spark):
    examples_df = rated(
        spark,
        ("0.55", "positive"),
        *[("0.7", "neutral")] * 3,
        ("1.0", "positive"),
        ("fails", "positive"),
        ("0.8", None),
    )
    calibration = fit_calibration(examples_df, make_positive_stub_scorer())
    assert rows(calibration) == [(55, 1, 1, 0.25), (70, 3, 0, 0.25), (99, 1, 1, 1.0)]

    results_df = documents(
        spark, *[{"confidence": value} for value in (0.0, 0.6, 0.995)]
    )
    assert rows(apply_calibration(results_df, calibration), "doc_no", "calibrated") == [
        (1, None),
        (2, 0.25),
        (3, 1.0),
    ]


def test_threshold_sweep_uses_exclusive_thresholds(spark):
    boundary_cases = [(str(pct / 100), "positive") for pct in range(50, 101)]
    sweep_df = threshold_sweep(
        rated(spark, *boundary_cases, ("fails", "neutral"), ("", "neutral")),
        make_positive_stub_scorer(),
    )
    assert rows(
        sweep_df, "threshold_pct", "positive", "errors", "correct", "is_best"
    ) == [(pct, 100 - pct, 1, 101 - pct, pct == 50) for pct in range(50, 100)]
