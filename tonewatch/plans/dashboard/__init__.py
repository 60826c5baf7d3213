"""Plans for dashboard panels, drill-downs, trends and approximate aggregates."""

from pyspark.sql import DataFrame, SparkSession

from tonewatch.jobs.summaries import refresh_dashboard, refresh_table
from tonewatch.operators import dashboard, estimates, trends
from tonewatch.sources.tables import read_repartitioned, read_table
from tonewatch.workspace import new_scratch_path


def dashboard_refresh_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Persist the dashboard panels: document count, labels, platforms and top 50 keywords."""
    documents = read_repartitioned(spark, data_dir, "scored_archive")
    stop_words = read_table(spark, data_dir, "stop_words")
    return refresh_dashboard(documents, stop_words, new_scratch_path(spark, "panels"))


def count_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the stored documents."""
    return dashboard.count_results(_read_archive(spark, data_dir))


def sentiment_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the document count and share for each sentiment label."""
    return dashboard.distribution(_read_archive(spark, data_dir), "sentiment")


def source_breakdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the sentiment distribution and share of sample data for each platform."""
    return dashboard.source_breakdown(_read_archive(spark, data_dir))


def dashboard_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute totals for every combination of week, platform and label."""
    return dashboard.dashboard_cube(_read_archive(spark, data_dir))


def sentiment_timeline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count documents per hour and label."""
    hourly = dashboard.sentiment_timeline(_read_archive(spark, data_dir))
    return hourly.withColumnRenamed("period_start", "hour_start")


def confidence_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the range and mean of confidence for each platform, label and author."""
    return dashboard.confidence_stats(_read_archive(spark, data_dir))


def confidence_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a confidence histogram for each label."""
    return dashboard.confidence_histogram(_read_archive(spark, data_dir))


def strongest_examples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top five positive and negative messages by confidence per platform and week."""
    return dashboard.top_confidence_examples(_read_archive(spark, data_dir))


def repoll_inflation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how much duplicate messages bias the label distribution."""
    return dashboard.measure_duplicate_bias(_read_archive(spark, data_dir))


def net_sentiment_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily and rolling seven-day net sentiment per platform."""
    return trends.net_sentiment_trend(_read_archive(spark, data_dir))


def negative_spike_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find hours when a platform's negative message count spikes above its trailing baseline."""
    return trends.detect_negative_spikes(_read_archive(spark, data_dir))


def approx_author_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct authors per day and trailing week from persisted daily sketches."""
    sketches = estimates.daily_author_sketches(_read_archive(spark, data_dir))
    return estimates.daily_author_reach(
        refresh_table(sketches, new_scratch_path(spark, "reach"))
    )


def approx_confidence_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate confidence percentiles for each platform and label."""
    return estimates.confidence_quantiles(_read_archive(spark, data_dir))


def review_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Draw a stratified random sample of 25 results per platform and label for manual review."""
    sample = estimates.stratified_sample(
        _read_archive(spark, data_dir), ["source", "sentiment"]
    )
    return sample.select(
        "doc_no",
        "source",
        "sentiment",
        "id",
        "text",
        "confidence",
        "stratum_docs",
        "weight",
    )


def _read_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "scored_archive")
