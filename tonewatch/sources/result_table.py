"""Result tables with catalog views for SQL, bucketing for joins and Bloom filters for lookups.

A table's name is a view over an external catalog table whose partitions are the active commit
folders. An append adds a partition. A compaction or an erasure creates a new external table and
swaps the view atomically, so a query sees either the old or the new rows, never both or neither.
"""

import hashlib
import json
import re
import uuid
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.types import StructType

from tonewatch.sources import files
from tonewatch.sources.batch_table import BatchTable, CommitFolder

LOOKUP_FIELDS = ("id", "user_id")

# Lookups read whole row groups, including 0.1% of those without a match (false positives).
ROW_GROUP_BYTES = 32 << 20
BLOOM_FILTER_FPP = 0.001

_CATALOG_FILE = "_catalog.json"
_SOURCE_PROPERTY = "tonewatch.source"
_PARTITIONS_PER_STATEMENT = 500


class ResultTable(BatchTable):
    """A ``BatchTable`` of results or other rows with an ``id`` or a ``user_id``.

    ``name`` registers a view in the session catalog with exactly the rows of ``read``. ``buckets``
    enables bucketing by id, which suits tables that receive each id at most once per load. Both
    settings are persisted, so later instances keep the views up to date and use the same layout.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType | str | None = None,
        name: str | None = None,
        buckets: int | None = None,
    ):
        super().__init__(spark, path, schema)
        self._location = files.qualify_path(spark, self.path)
        self._tag = hashlib.sha256(self._location.encode()).hexdigest()[:16]
        self.names, self.buckets = self._settle_catalog(name, buckets)
        self._publish(whole=True)

    def lookup(self, field: str, *values: str | None) -> DataFrame:
        """Return rows whose ``id`` or ``user_id`` equals one of the values. Nulls never match.

        Bloom filters skip row groups without a match. Files are sorted by author, so within the
        remaining row groups only the requested author's pages are read.
        """
        if field not in LOOKUP_FIELDS:
            raise ValueError(
                f"Lookups are by {' or '.join(LOOKUP_FIELDS)}, not by {field!r}"
            )
        return self.read().filter(col(field).isin([v for v in values if v is not None]))

    def alongside(self, df: DataFrame) -> DataFrame:
        """Co-partition ``df`` with the buckets so that a join on id does not shuffle the table."""
        return df.repartition(self.buckets, "id") if self.buckets else df

    def _rows(
        self,
        snapshot: CommitFolder | None,
        batches: list[CommitFolder],
        partition_filter: Column | None = None,
    ) -> DataFrame:
        """Read the rows, via the catalog if bucketed, as only it holds the bucketing metadata."""
        if not self.buckets:
            return super()._rows(snapshot, batches, partition_filter)
        self._publish(whole=True)
        # Snapshot paths sort before batch paths, so this bound only excludes batches added later.
        max_partition = (
            batches[-1].path.removeprefix(self.path) if batches else "/batch="
        )
        source_df = self.spark.table(self._source(self._views()[-1], snapshot))
        return source_df.filter(col("stored_in") <= max_partition).drop("stored_in")

    def _write(self, df: DataFrame, folder: str, partition_by: Sequence[str]) -> None:
        if not self.buckets and "user_id" in df.columns:
            df = df.sortWithinPartitions(*partition_by, "user_id")
        writer = (
            self.alongside(df)
            .write.format("parquet")
            .options(**_get_bloom_filter_options(df))
        )
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        if not self.buckets:
            writer.save(folder)
            return
        # Bucketed writes require a catalog table. It is external, so dropping it keeps the files.
        staging_table = f"results_{self._tag}_{uuid.uuid4().hex}"
        writer = writer.bucketBy(self.buckets, "id").sortBy("id")
        try:
            writer.saveAsTable(staging_table, path=self._at(folder))
        finally:
            self.spark.sql(f"DROP TABLE IF EXISTS {staging_table}")

    def _commit(self, staging_path: str, parent: str, name: str) -> None:
        super()._commit(staging_path, parent, name)
        self._publish(whole=False)

    def _settle_catalog(
        self, name: str | None, buckets: int | None
    ) -> tuple[list, int | None]:
        metadata_path = f"{self.path}/{_CATALOG_FILE}"
        stored = {"names": [], "buckets": None}
        if files.exists(self.spark, metadata_path):
            stored = json.loads(files.read_text(self.spark, metadata_path))
        if buckets and not stored["buckets"] and any(self.current()):
            raise ValueError(f"{self.path} already holds rows that are not in buckets")
        resolved = {"names": stored["names"], "buckets": stored["buckets"] or buckets}
        if name and name not in stored["names"]:
            if not re.fullmatch(r"\w+(\.\w+)*", name, re.ASCII):
                raise ValueError(
                    f"A table name has only letters, digits, '_' and '.': {name!r}"
                )
            self._shown_by(name)
            resolved["names"] = [*stored["names"], name]
        if resolved != stored:
            files.write_text(
                self.spark, metadata_path, json.dumps(resolved), replace=True
            )
        return resolved["names"], resolved["buckets"]

    def _views(self) -> list[str]:
        return [*self.names, f"results_{self._tag}"] if self.buckets else self.names

    def _publish(self, whole: bool) -> None:
        """Sync the views with the latest batches, or with all batches if ``whole`` is set.

        Every step is idempotent, so reopening the table recovers from a crash between steps.
        """
        for view in self._views():
            snapshot = max(self.newest(f"{self.path}/_snapshots"), default=None)
            source = self._source(view, snapshot)
            current_source = self._shown_by(view)
            if current_source != source:
                self._swap(view, source, snapshot)
                if current_source:
                    self.spark.sql(f"DROP TABLE IF EXISTS {current_source}")
            # Also needed after a swap: the writer may have added a batch to the old source during it.
            self._add_batches(
                source, snapshot, self.batches() if whole else self.newest()
            )

    def _swap(self, view: str, source: str, snapshot: CommitFolder | None) -> None:
        bucket_clause = f"CLUSTERED BY (id) SORTED BY (id) INTO {self.buckets} BUCKETS"
        self.spark.sql(
            f"""CREATE TABLE IF NOT EXISTS {source} ({self.schema.toDDL()}, stored_in string)
            USING parquet PARTITIONED BY (stored_in) {bucket_clause if self.buckets else ""}
            LOCATION {_quote_sql_string(self._location)}"""
        )
        if snapshot:
            self._add_partitions(source, _list_leaf_folders(self.spark, snapshot.path))
        self._add_batches(source, snapshot, self.batches())
        self.spark.sql(
            f"""CREATE OR REPLACE VIEW {view} TBLPROPERTIES ('{_SOURCE_PROPERTY}' = '{source}')
            AS SELECT * EXCEPT (stored_in) FROM {source}"""
        )

    def _source(self, view: str, snapshot: CommitFolder | None) -> str:
        return f"{view}_{self._tag}_{snapshot.name if snapshot else 0}"

    def _shown_by(self, view: str) -> str | None:
        """Return the view's backing table, if any. Raise if the name belongs to another table."""
        if not self.spark.catalog.tableExists(view):
            return None
        properties = dict(self.spark.sql(f"SHOW TBLPROPERTIES {view}").collect())
        source = properties.get(_SOURCE_PROPERTY, "")
        if self._tag not in source:
            raise ValueError(
                f"The name {view} belongs to another table than {self.path}"
            )
        return source

    def _add_batches(
        self, source: str, snapshot: CommitFolder | None, batches: list[CommitFolder]
    ) -> None:
        min_number = snapshot.number if snapshot else 0
        self._add_partitions(
            source, [batch.path for batch in batches if batch.number >= min_number]
        )

    def _add_partitions(self, source: str, folders: list[str]) -> None:
        partitions = [
            f"PARTITION (stored_in = {_quote_sql_string(folder.removeprefix(self.path))}) "
            f"LOCATION {_quote_sql_string(self._at(folder))}"
            for folder in folders
        ]
        for start in range(0, len(partitions), _PARTITIONS_PER_STATEMENT):
            partition_specs = " ".join(
                partitions[start : start + _PARTITIONS_PER_STATEMENT]
            )
            self.spark.sql(f"ALTER TABLE {source} ADD IF NOT EXISTS {partition_specs}")

    def _at(self, folder: str) -> str:
        """Qualify the path, since the catalog resolves relative paths against the warehouse."""
        return self._location + folder.removeprefix(self.path)


def _get_bloom_filter_options(df: DataFrame) -> dict:
    """Return writer options. Parquet picks the smallest sufficient filter from 1 KB to 1 MB."""
    options = {
        "parquet.block.size": ROW_GROUP_BYTES,
        "parquet.bloom.filter.adaptive.enabled": True,
    }
    for field in set(LOOKUP_FIELDS) & set(df.columns):
        options[f"parquet.bloom.filter.enabled#{field}"] = True
        options[f"parquet.bloom.filter.fpp#{field}"] = BLOOM_FILTER_FPP
        options[f"parquet.bloom.filter.candidates.number#{field}"] = 11
    return options


def _list_leaf_folders(spark: SparkSession, folder: str) -> list[str]:
    """List a snapshot's leaf partition folders, e.g. one per week after a compaction."""
    parts = [name for name in files.list_names(spark, folder) if "=" in name]
    return [
        leaf for part in parts for leaf in _list_leaf_folders(spark, f"{folder}/{part}")
    ] or [folder]


def _quote_sql_string(text: str) -> str:
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"
