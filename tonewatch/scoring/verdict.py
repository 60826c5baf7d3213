"""Derive sentiment and confidence from text, for both batch and streaming DataFrames."""

from typing import Protocol

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, isnan, lit, lower, when

from tonewatch.functions.text import is_blank, truncate_text

# A label is accepted only if its score is strictly above the threshold. Text is truncated to
# the model input window (the first 512 characters) before scoring.
CONFIDENCE_THRESHOLD = 0.6
MODEL_WINDOW_CHARS = 512

PREDICTION_SCHEMA = "struct<label: string, score: double, error: string>"


class Scorer(Protocol):
    def predict(self, df: DataFrame, text: str) -> DataFrame:
        """Add ``prediction`` (``PREDICTION_SCHEMA``) for the ``text`` column, keeping every row.

        Null texts need not be scored, and their predictions are ignored. A text that cannot be
        scored gets an ``error`` and must not affect other rows.
        """


def classify_text(
    df: DataFrame,
    scorer: Scorer,
    text: str = "text",
    max_chars: int | None = MODEL_WINDOW_CHARS,
) -> DataFrame:
    """Add ``is_blank`` and the scorer's raw ``prediction``, which is null for a blank text.

    The blank check uses the untruncated text. ``max_chars=None`` disables truncation.
    """
    input_text = col(text) if max_chars is None else truncate_text(text, max_chars)
    has_text = ~col("is_blank")
    prepared = df.withColumn("is_blank", is_blank(text)).withColumn(
        "_scorer_input", when(has_text, input_text)
    )
    predicted = scorer.predict(prepared, "_scorer_input")
    return predicted.withColumn("prediction", when(has_text, col("prediction"))).select(
        *df.columns, "is_blank", "prediction"
    )


def label_sentiment(
    df: DataFrame, threshold: float = CONFIDENCE_THRESHOLD
) -> DataFrame:
    """Add ``sentiment`` and ``confidence`` columns derived from ``prediction``.

    'neutral' covers both uncertain and neutral predictions: a score at or below the threshold, or
    a label other than positive or negative. Blank texts and failures have confidence 0.
    """
    score = col("prediction.score")
    has_error = col("prediction.error").isNotNull()
    sentiment = when(has_error, "error").otherwise(
        thresholded_label(col("prediction.label"), score, threshold)
    )
    confidence = when(~has_error, coalesce(score, lit(0.0))).otherwise(0.0)
    return df.withColumns({"sentiment": sentiment, "confidence": confidence})


def thresholded_label(
    label: Column, score: Column, threshold: float | Column
) -> Column:
    """Return the lowercase label if positive or negative and above threshold, else 'neutral'."""
    # Spark sorts NaN above every number, so it must be excluded explicitly.
    is_confident = (score > threshold) & ~isnan(score)
    polarity = lower(label)
    return when(
        is_confident & polarity.isin("positive", "negative"), polarity
    ).otherwise("neutral")


def score_sentiment(
    df: DataFrame,
    scorer: Scorer,
    text: str = "text",
    threshold: float = CONFIDENCE_THRESHOLD,
    max_chars: int | None = MODEL_WINDOW_CHARS,
) -> DataFrame:
    """Add ``is_blank``, ``sentiment`` and ``confidence`` to every row, without a shuffle."""
    return label_sentiment(classify_text(df, scorer, text, max_chars), threshold).drop(
        "prediction"
    )
