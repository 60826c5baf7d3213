"""Evaluation and calibration of scorers against human ratings, and drift between scorers."""

from collections.abc import Mapping

from pyspark.ml.regression import IsotonicRegression
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    count_if,
    desc,
    explode,
    floor,
    inline_outer,
    isnotnull,
    lead,
    least,
    lit,
    rint,
    row_number,
    sequence,
    struct,
    try_divide,
    when,
)

from tonewatch.functions.times import utc_week
from tonewatch.operators.relational import share_within
from tonewatch.scoring.verdict import (
    Scorer,
    thresholded_label,
    classify_text,
    score_sentiment,
)
from tonewatch.workspace import materialize

RATINGS = ("positive", "negative", "neutral")


def evaluate_scorers(examples: DataFrame, scorers: Mapping[str, Scorer]) -> DataFrame:
    """Compute precision, recall and F1 per scorer and label in one pass over the examples."""
    rated = examples.filter(isnotnull("rating")).select("text", "rating")
    count_structs = []
    for index, (name, scorer) in enumerate(scorers.items()):
        prediction_col = f"verdict_{index}"
        scored = score_sentiment(rated, scorer)
        rated = scored.select(*rated.columns, col("sentiment").alias(prediction_col))
        for label in RATINGS:
            is_actual = col("rating") == label
            is_predicted = col(prediction_col) == label
            count_structs.append(
                struct(
                    lit(name).alias("scorer"),
                    lit(label).alias("label"),
                    count_if(is_actual).alias("rated"),
                    count_if(is_predicted).alias("predicted"),
                    count_if(is_actual & is_predicted).alias("correct"),
                )
            )
    counts = rated.agg(array(*count_structs).alias("outcomes")).select(
        inline_outer("outcomes")
    )
    return counts.selectExpr(
        "*",
        "try_divide(correct, predicted) AS precision",
        "try_divide(correct, rated) AS recall",
        "try_divide(2 * correct, rated + predicted) AS f1",
    )


def threshold_sweep(examples: DataFrame, scorer: Scorer) -> DataFrame:
    """Compute predicted label counts and accuracy at each confidence threshold from 50% to 99%.

    Each text is scored once and bucketed by the highest threshold its score exceeds. Only the
    resulting few hundred groups are evaluated against every threshold.
    """
    score = col("prediction.score")
    rounded_pct = rint(score * 100)
    max_exceeded_pct = when(score > rounded_pct / 100, rounded_pct).otherwise(
        rounded_pct - 1
    )
    raw_label = when(isnotnull("prediction.error"), "error").otherwise(
        thresholded_label(col("prediction.label"), score, 0.0)
    )
    groups = (
        classify_text(examples.filter(isnotnull("rating")), scorer)
        .groupBy("rating", raw_label.alias("side"), max_exceeded_pct.alias("beats_pct"))
        .count()
        # Add a zero-count group so that every threshold gets a row even if there are no examples.
        .unionByName(
            examples.sparkSession.sql("SELECT 0L AS count"), allowMissingColumns=True
        )
    )
    exploded = groups.selectExpr(
        "*", "explode(sequence(50, 99)) AS threshold_pct"
    ).selectExpr(
        "*",
        "IF(side = 'error' OR beats_pct >= threshold_pct, side, 'neutral') AS sentiment",
    )

    def count_where(condition: Column) -> Column:
        return F.sum(when(condition, col("count")).otherwise(0))

    sentiment = col("sentiment")
    correct = count_where(sentiment == col("rating"))
    metrics = exploded.groupBy("threshold_pct").agg(
        *[count_where(sentiment == label).alias(label) for label in RATINGS],
        count_where(sentiment == "error").alias("errors"),
        correct.alias("correct"),
        try_divide(correct, F.sum("count")).alias("accuracy"),
    )
    rank = row_number().over(Window.orderBy(desc("correct"), "threshold_pct"))
    return metrics.withColumn("is_best", rank == 1)


def fit_calibration(examples: DataFrame, scorer: Scorer) -> DataFrame:
    """Estimate the probability that a prediction matches the human rating, per 1% score bin.

    Uses isotonic regression over the bins, so the probability never decreases as the score rises.
    """
    bins = materialize(
        _score_against_ratings(examples, scorer)
        .groupBy(_score_bin(col("confidence")).alias("bin"))
        .agg(count("*").alias("examples"), count_if("agrees").alias("correct")),
        "bins",
    )
    if bins.isEmpty():
        return bins.withColumn("calibrated", lit(None).cast("double"))
    points = bins.selectExpr(
        "*", "double(bin) AS features", "correct / examples AS label"
    )
    regression = IsotonicRegression(weightCol="examples", predictionCol="calibrated")
    # Use a single partition (at most 100 rows) so that bins are not pooled separately per partition.
    return (
        regression.fit(points.coalesce(1))
        .transform(points)
        .select(*bins.columns, "calibrated")
    )


def apply_calibration(results: DataFrame, calibration: DataFrame) -> DataFrame:
    """Add ``calibrated`` from the highest fitted bin at or below each row's ``confidence``."""
    next_bin = lead("bin", default=100).over(Window.orderBy("bin"))
    bin_lookup = calibration.withColumn("until", next_bin - 1).select(
        explode(sequence("bin", "until")).alias("_bin"), "calibrated"
    )
    binned = results.withColumn("_bin", _score_bin(col("confidence")))
    return binned.join(bin_lookup, "_bin", "left").drop("_bin")


def check_calibration(
    examples: DataFrame, scorer: Scorer, calibration: DataFrame
) -> DataFrame:
    """Compare predicted confidence with observed agreement with human ratings, per 5% score bin.

    Confidence is reported before calibration as ``mean_score`` and after as ``mean_calibrated``.
    """
    return (
        apply_calibration(_score_against_ratings(examples, scorer), calibration)
        .groupBy(
            (floor(_score_bin(col("confidence")) / 5) * 5).cast("int").alias("from_pct")
        )
        .agg(
            count("*").alias("examples"),
            avg(col("agrees").cast("int")).alias("agreement"),
            avg("confidence").alias("mean_score"),
            avg("calibrated").alias("mean_calibrated"),
        )
    )


def rescore_drift(documents: DataFrame, scorer: Scorer) -> DataFrame:
    """Rescore documents with ``scorer`` and count weekly transitions from stored to new labels."""
    stored = documents.select(
        "text",
        utc_week("timestamp").alias("week"),
        col("sentiment").alias("stored"),
        col("confidence").alias("stored_confidence"),
    )
    transitions = (
        score_sentiment(stored, scorer)
        .groupBy("week", "stored", col("sentiment").alias("rescored"))
        .agg(
            count("*").alias("docs"),
            avg("stored_confidence").alias("stored_confidence"),
            avg("confidence").alias("rescored_confidence"),
        )
    )
    share = share_within("docs", "week", "stored").alias("share")
    return transitions.select(
        "week",
        "stored",
        "rescored",
        "docs",
        share,
        "stored_confidence",
        "rescored_confidence",
    )


def _score_against_ratings(examples: DataFrame, scorer: Scorer) -> DataFrame:
    """Score rated texts and flag predictions that match the rating, dropping null scores."""
    return (
        classify_text(examples.filter(isnotnull("rating")), scorer)
        .filter(isnotnull("prediction.score"))
        .selectExpr(
            "prediction.score AS confidence",
            "lower(prediction.label) = rating AS agrees",
        )
    )


def _score_bin(score: Column) -> Column:
    return least(floor(score * 100), lit(99)).cast("int")
