"""Keyword analysis of stored messages: word clouds, trends, word pairs, themes and subjects."""

from pyspark.sql import DataFrame, SparkSession

from tonewatch.operators import estimates
from tonewatch.sources.tables import read_repartitioned, read_table


def approx_frequent_keywords(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the most frequent keywords in the stored documents, with approximate counts."""
    return estimates.frequent_keywords(*_read_texts_and_stop_words(spark, data_dir))


def _read_texts_and_stop_words(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    return read_repartitioned(spark, data_dir, "scored_archive"), read_table(
        spark, data_dir, "stop_words"
    )
