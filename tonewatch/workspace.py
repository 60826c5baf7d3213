"""Scratch storage that is shared by all executors and survives executor loss."""

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from tonewatch.sources import files

SHARED_FOLDER_CONF_KEY = "spark.checkpoint.dir"


def get_shared_folder(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``; a local session without one gets its own."""
    sc = spark.sparkContext
    folder = spark.conf.get(SHARED_FOLDER_CONF_KEY, None) or sc.getCheckpointDir()
    if folder:
        return folder.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError(
            f"Set {SHARED_FOLDER_CONF_KEY} to a folder that all executors share."
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="tonewatch-"))
    return sc.getCheckpointDir()


def new_scratch_path(spark: SparkSession, label: str) -> str:
    """Return a unique path in the shared folder."""
    return f"{get_shared_folder(spark)}/{label}-{uuid.uuid4().hex}"


def materialize(df: DataFrame, label: str = "stage") -> DataFrame:
    """Write ``df`` to a Parquet table in the shared folder and return a scan of that table.

    This truncates the lineage in a way that survives executor loss. Unlike ``checkpoint()``, it
    also gives the optimizer accurate size statistics and enables column pruning downstream. The
    table is deleted when the application exits.
    """
    path = new_scratch_path(df.sparkSession, label)
    df.write.parquet(path)
    files.remove_at_exit(df.sparkSession, path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def materialize_bucketed(
    df: DataFrame, join_key: str, num_buckets: int, label: str
) -> DataFrame:
    """Materialize ``df`` bucketed by ``join_key``, so later joins on that key do not shuffle it.

    Repartition ``df`` by ``join_key`` into ``num_buckets`` partitions first, so that each bucket
    is written as one file.
    """
    spark = df.sparkSession
    table_name = f"scratch_{uuid.uuid4().hex}"
    path = files.qualify_path(spark, new_scratch_path(spark, label))
    try:
        # Use zstd: the table is kept for several passes, and Snappy compresses long text poorly.
        df.write.bucketBy(num_buckets, join_key).saveAsTable(
            table_name, "parquet", path=path, compression="zstd"
        )
        files.remove_at_exit(spark, path)
        return spark.table(table_name)
    finally:
        # The scan has already resolved the bucket spec; dropping an external table keeps its files.
        spark.sql(f"DROP TABLE IF EXISTS {table_name}")


@contextmanager
def materialized(df: DataFrame, label: str = "stage") -> Iterator[DataFrame]:
    """Materialize ``df`` within a ``with`` block and delete the table on exit."""
    path = new_scratch_path(df.sparkSession, label)
    try:
        df.write.parquet(path)
        yield df.sparkSession.read.schema(df.schema).parquet(path)
    finally:
        files.remove(df.sparkSession, path)


class CheckpointManager:
    """Truncates the lineage of an iterative job using reliable checkpoints in the shared folder.

    This is faster than ``materialize``, but gives the optimizer no size statistics. Each
    checkpoint replaces the previous one, and the last is deleted when the application exits.
    """

    def __init__(self):
        self._last = None

    def advance(self, df: DataFrame) -> DataFrame:
        spark = df.sparkSession
        folder = get_shared_folder(spark)
        if spark.sparkContext.getCheckpointDir() is None:
            spark.sparkContext.setCheckpointDir(folder)
        checkpointed_df = df.checkpoint()
        if self._last:
            files.remove(spark, self._last)
        self._last = (
            checkpointed_df._jdf.queryExecution()
            .analyzed()
            .rdd()
            .getCheckpointFile()
            .get()
        )
        files.remove_at_exit(spark, self._last)
        return checkpointed_df


@contextmanager
def cached(df: DataFrame) -> Iterator[DataFrame]:
    """Cache ``df`` within a ``with`` block. Lost partitions are recomputed from lineage."""
    df.persist()
    try:
        yield df
    finally:
        df.unpersist()
