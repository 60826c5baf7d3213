"""Plans for evaluating, tuning and training sentiment scorers."""

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession

from tonewatch.jobs import training
from tonewatch.jobs.summaries import refresh_table
from tonewatch.operators import evaluation, forum
from tonewatch.plans import inputs
from tonewatch.sources.tables import read_repartitioned, read_table
from tonewatch.workspace import new_scratch_path

# Hold out the archive's last week as the test set for the model distilled from earlier weeks.
DISTILLATION_TEST_START = datetime(2024, 2, 5, tzinfo=UTC)


def scorer_evaluation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate the lexicon and the pretrained classifier against human ratings, per label."""
    scorers = {
        "lexicon": inputs.lexicon(spark, data_dir),
        "classifier": inputs.classifier(spark, data_dir),
    }
    return evaluation.evaluate_scorers(
        read_repartitioned(spark, data_dir, "rated_messages"), scorers
    )


def threshold_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the classifier's accuracy at each confidence threshold and flag the best one."""
    examples = read_repartitioned(spark, data_dir, "rated_messages")
    return evaluation.threshold_sweep(examples, inputs.classifier(spark, data_dir))


def calibrate_confidence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit and persist a calibration from classifier score to probability of human agreement."""
    examples = read_repartitioned(spark, data_dir, "rated_messages")
    calibration = evaluation.fit_calibration(
        examples.filter(examples.fold != training.HELD_OUT_FOLD),
        inputs.classifier(spark, data_dir),
    )
    return refresh_table(calibration, new_scratch_path(spark, "calibration"))


def calibration_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate the persisted calibration on the held-out fold."""
    examples = read_repartitioned(spark, data_dir, "rated_messages")
    return evaluation.check_calibration(
        examples.filter(examples.fold == training.HELD_OUT_FOLD),
        inputs.classifier(spark, data_dir),
        calibrate_confidence(spark, data_dir),
    )


def rescore_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rescore the archive with the lexicon and report weekly drift from the stored labels."""
    documents = read_repartitioned(spark, data_dir, "scored_archive")
    return evaluation.rescore_drift(documents, inputs.lexicon(spark, data_dir))


def truncation_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare lexicon predictions on the truncated and full text of long posts."""
    posts = read_table(spark, data_dir, "forum_posts")
    return forum.truncation_impact(posts, inputs.lexicon(spark, data_dir))


def classify_long_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the full text of every post in chunks with the pretrained classifier."""
    posts = read_table(spark, data_dir, "forum_posts")
    return forum.classify_whole_posts(posts, inputs.classifier(spark, data_dir))


def train_sentiment_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a three-class model on human ratings and return predictions for the held-out fold."""
    examples = read_table(spark, data_dir, "rated_messages")
    return training.train_on_ratings(
        examples, new_scratch_path(spark, "rated")
    ).predictions


def distil_archive_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distil a lightweight model from stored labels and return predictions for later messages."""
    documents = read_table(spark, data_dir, "scored_archive")
    run = training.distil_stored_labels(
        documents, DISTILLATION_TEST_START, new_scratch_path(spark, "distilled")
    )
    return run.predictions
