"""Tables with one current row per key, stored as an append-only changelog."""

import json
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from tonewatch.operators.relational import latest_per_key
from tonewatch.sources import files
from tonewatch.sources.batch_table import BatchTable, is_batch_table
from tonewatch.sources.result_table import ResultTable

_KEYS_FILE = "_keys.json"


class KeyedTable:
    """A merge-on-read table: upserts append without reading; reads take the latest row per key.

    ``compact`` drops superseded rows and may run concurrently with the writer. A table keyed by
    ``id`` can set ``buckets`` to be read, joined and compacted without a shuffle.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        keys: Sequence[str],
        buckets: int | None = None,
    ):
        self.keys = list(keys)
        versioned_schema = f"{schema}, _version bigint, _deleted boolean"
        self.versions = ResultTable(spark, path, versioned_schema, buckets=buckets)
        self.columns = self.versions.schema.names[:-2]
        metadata_path = f"{self.versions.path}/{_KEYS_FILE}"
        if not files.exists(spark, metadata_path):
            files.write_text(
                spark, metadata_path, json.dumps({"schema": schema, "keys": self.keys})
            )

    def upsert(
        self, changes_df: DataFrame, load: str, deleted: Column | None = None
    ) -> bool:
        """Upsert one row per key, or delete it where ``deleted`` is true.

        Return False, and change nothing, if this load was already applied.
        """
        metadata_columns = {
            "_version": lit(self.versions.next_number()).cast("bigint"),
            "_deleted": lit(False) if deleted is None else deleted,
        }
        return self.versions.append(changes_df.withColumns(metadata_columns), load)

    def compact(self) -> None:
        """Rewrite the table with only its current rows."""
        self.versions.rewrite(self._current)

    def read(self) -> DataFrame:
        return self._current(self.versions.read()).select(*self.columns)

    def _current(self, versions_df: DataFrame) -> DataFrame:
        return latest_per_key(versions_df, self.keys, ["_version"]).filter(
            ~col("_deleted")
        )


def open_keyed_table(spark: SparkSession, path: str) -> KeyedTable | None:
    """Open the keyed table at ``path``, or return None if there is none."""
    if not files.exists(spark, f"{path}/{_KEYS_FILE}"):
        return None
    metadata = json.loads(files.read_text(spark, f"{path}/{_KEYS_FILE}"))
    return KeyedTable(spark, path, metadata["schema"], metadata["keys"])


def read_current_rows(spark: SparkSession, path: str) -> DataFrame:
    """Read the current rows of a ``KeyedTable``, a ``BatchTable`` or any other Parquet table."""
    if keyed_table := open_keyed_table(spark, path):
        return keyed_table.read()
    if is_batch_table(spark, path):
        return BatchTable(spark, path).read()
    return spark.read.parquet(path)
