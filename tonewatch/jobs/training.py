"""Train replacement scorers, save them, and evaluate the saved models on held-out messages."""

import logging
from dataclasses import dataclass
from datetime import datetime

from pyspark.ml.classification import LogisticRegression, NaiveBayes
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    lit,
    map_from_arrays,
    try_element_at,
    when,
)

from tonewatch.functions.text import truncate_text
from tonewatch.jobs.summaries import refresh_table
from tonewatch.operators.results import latest_documents
from tonewatch.scoring.trained import TrainedScorer
from tonewatch.scoring.verdict import MODEL_WINDOW_CHARS, classify_text
from tonewatch.workspace import materialize

logger = logging.getLogger(__name__)

HELD_OUT_FOLD = 0


@dataclass(frozen=True)
class TrainingRun:
    """The reloaded model with its predictions and accuracy on the held-out set."""

    scorer: TrainedScorer
    predictions: DataFrame
    accuracy: float | None


def train_on_ratings(examples: DataFrame, path: str) -> TrainingRun:
    """Train a logistic regression classifier on human ratings (positive, negative or neutral).

    The model is saved to ``<path>/model``. The held-out fold is excluded from training.
    """
    is_held_out = col("fold") == HELD_OUT_FOLD
    classifier = LogisticRegression(
        family="multinomial", regParam=0.002, maxIter=15, standardization=False
    )
    model = TrainedScorer.train(examples.filter(~is_held_out), "rating", classifier)
    scorer = _save_and_reload(examples.sparkSession, model, path)
    predictions = classify_text(examples.filter(is_held_out), scorer).selectExpr(
        "example_id",
        "rating",
        "coalesce(prediction.label, 'neutral') AS predicted",
        "coalesce(prediction.score, 0D) AS confidence",
    )
    return _evaluate(scorer, predictions, col("rating"), path)


def distil_stored_labels(
    documents: DataFrame, test_from: datetime, path: str
) -> TrainingRun:
    """Distil the model that produced the stored labels, training on messages before ``test_from``.

    Naive Bayes trains in a single pass, which suits a training set as large as the store. Messages
    are deduplicated, and those at or after ``test_from`` are held out.
    """
    labelled = documents.filter(
        "sentiment IN ('positive', 'negative') AND timestamp IS NOT NULL"
    )
    messages = materialize(
        latest_documents(labelled).select("doc_no", "text", "timestamp", "sentiment"),
        "messages",
    )
    is_held_out = col("timestamp") >= test_from
    model = TrainedScorer.train(
        messages.filter(~is_held_out), "sentiment", NaiveBayes(smoothing=0.5)
    )
    scorer = _save_and_reload(documents.sparkSession, model, path)

    test_df = messages.filter(is_held_out).withColumn(
        "text", truncate_text("text", MODEL_WINDOW_CHARS)
    )
    probs_by_label = map_from_arrays(lit(scorer.labels), "probabilities")
    p_positive = coalesce(try_element_at(probs_by_label, lit("positive")), lit(0.0))
    predictions = scorer.with_probabilities(test_df, "text").select(
        "doc_no",
        col("sentiment").alias("stored"),
        p_positive.alias("p_positive"),
        when(p_positive >= 0.5, "positive").otherwise("negative").alias("predicted"),
    )
    return _evaluate(scorer, predictions, col("stored"), path)


def _save_and_reload(
    spark: SparkSession, scorer: TrainedScorer, path: str
) -> TrainedScorer:
    scorer.save(spark, f"{path}/model")
    return TrainedScorer.load(spark, f"{path}/model")


def _evaluate(
    scorer: TrainedScorer, predictions: DataFrame, label: Column, path: str
) -> TrainingRun:
    saved_predictions = refresh_table(predictions, f"{path}/predictions")
    accuracy = saved_predictions.agg(
        avg((col("predicted") == label).cast("int"))
    ).first()[0]
    logger.info("Held-out accuracy of %s/model: %s", path, accuracy)
    return TrainingRun(scorer, saved_predictions, accuracy)
