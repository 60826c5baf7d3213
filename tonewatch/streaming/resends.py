"""Deduplicate messages that a producer retry sent to a topic more than once.

Each such message carries a ``publication`` ID that is stable across retries. Neither deduplication
method expires these IDs, so a load is counted once no matter how late it is retried.
"""

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    col,
    expr,
    lit,
    min_by,
    pmod,
    struct,
    substring_index,
    xxhash64,
)

from tonewatch.sources import files
from tonewatch.workspace import cached

DELIVERY_SCHEMA = "publication string, first_seq bigint"

# Number of partitions, hashed by load ID. Two years of ingestion puts about two loads in each.
LOAD_FOLDERS = 1 << 16


def deduplicate_publications(stream: DataFrame) -> DataFrame:
    """Deduplicate the stream on ``publication``. Intended for jobs that are already stateful."""
    if "publication" not in stream.columns:
        return stream
    return stream.dropDuplicates(["publication"]).drop("publication")


@contextmanager
def first_deliveries(records: DataFrame, path: str) -> Iterator[DataFrame]:
    """Yield the batch with only each publication's first delivery, without using streaming state.

    First deliveries are tracked in a Parquet table at ``path``, and a batch reads only the
    partitions for its own loads. A replayed batch finds its earlier entries there, so it keeps the
    same records.
    """
    if "publication" not in records.columns:
        yield records
        return
    spark = records.sparkSession
    load_id = substring_index("publication", "/", 1)
    with cached(records):
        # Records from other producers have no load ID and do not need to be tracked.
        tracked_records = records.filter(col("publication").contains("/")).withColumn(
            "folder", pmod(xxhash64(load_id), lit(LOAD_FOLDERS))
        )
        partition_dirs = [
            f"{path}/folder={n}"
            for (n,) in tracked_records.select("folder").distinct().collect()
        ]
        if not partition_dirs:
            yield records
            return
        new_deliveries = tracked_records.groupBy("folder", "publication").agg(
            min_by("seq", struct("arrived_at", "seq")).alias("first_seq")
        )
        if existing_dirs := [
            directory for directory in partition_dirs if files.exists(spark, directory)
        ]:
            new_deliveries = new_deliveries.join(
                spark.read.schema(DELIVERY_SCHEMA).parquet(*existing_dirs),
                "publication",
                "left_anti",
            )
        new_deliveries.write.parquet(path, mode="append", partitionBy="folder")
        deliveries = (
            spark.read.schema(DELIVERY_SCHEMA)
            .parquet(*partition_dirs)
            .toDF("delivered", "first_seq")
        )
        yield records.join(
            deliveries, expr("publication = delivered AND seq <> first_seq"), "anti"
        )
