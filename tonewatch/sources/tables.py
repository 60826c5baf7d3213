"""Readers for the input tables in a data folder, each a ``<name>.parquet`` file or folder."""

from pyspark.sql import DataFrame, SparkSession

from tonewatch import schemas
from tonewatch.operators.relational import get_shuffle_partitions

INPUT_SCHEMAS = {
    "classifier_weights": schemas.MODEL_WEIGHTS,
    "forum_posts": schemas.POST,
    "landed_lines": schemas.LANDED_LINE,
    "rated_messages": schemas.RATED_MESSAGE,
    "saved_searches": schemas.SAVED_SEARCH,
    "scored_archive": schemas.DOCUMENT,
    "search_topics": schemas.TOPIC,
    "stop_words": schemas.STOP_WORD,
    "stream_records": schemas.LOG_RECORD,
    "tone_lexicon": schemas.LEXICON,
    "transformer_files": schemas.MODEL_FILE,
    "tweet_pages": schemas.TWEET_PAGE,
}

# About a thousand compressed messages.
MIN_BYTES_PER_TASK = 96 << 10

# Several splits per core. Sources of unknown size, such as a topic, exceed this threshold.
_LARGE_INPUT_BYTES_PER_CORE = 1 << 30


def get_table_path(data_dir: str, name: str) -> str:
    return f"{str(data_dir).rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an input table with its declared schema."""
    return spark.read.schema(INPUT_SCHEMAS[name]).parquet(
        get_table_path(data_dir, name)
    )


def read_repartitioned(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an input table for parsing, tokenizing or scoring; see ``repartition_scan``."""
    return repartition_scan(read_table(spark, data_dir, name))


def repartition_scan(df: DataFrame, splits_per_core: float = 0.5) -> DataFrame:
    """Repartition a scan that has too few splits to keep the cores busy.

    A few megabytes of compressed text fit in one split but take seconds to process. Inputs with
    more than ``splits_per_core`` are returned unchanged, so large data is never shuffled here.
    Inputs too small to justify multiple tasks and output files are also returned unchanged.
    """
    cores = min(
        df.sparkSession.sparkContext.defaultParallelism, get_shuffle_partitions(df)
    )
    size_bytes = _estimate_size_bytes(df)
    if size_bytes > cores * _LARGE_INPUT_BYTES_PER_CORE:
        return df
    num_tasks = min(cores, size_bytes // MIN_BYTES_PER_TASK)
    needs_repartition = (
        num_tasks > 1 and df.rdd.getNumPartitions() <= splits_per_core * num_tasks
    )
    return df.repartition(num_tasks) if needs_repartition else df


def repartition_range_scan(df: DataFrame) -> DataFrame:
    """Apply ``repartition_scan`` to a range of a sorted table, where only some splits have rows."""
    return repartition_scan(df, splits_per_core=4)


def _estimate_size_bytes(df: DataFrame) -> int:
    return int(str(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))
