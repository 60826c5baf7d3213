"""Parquet tables with atomic, idempotent appends, so that jobs can be retried safely.

Each write goes to a staging directory and is then renamed into the table, so readers see all of
it or none. The directory name includes the load ID, which is used to detect duplicate loads.
Stored rows are never overwritten. Metadata files track the latest commits, so a commit needs no
directory listing and its cost does not grow with history. A table has one writer at a time::

    <path>/_schema.json
    <path>/_head.json                            manifest of the latest batches
    <path>/_loads/<load>                         load marker holding the batch number
    <path>/batch=<number>-<load>/
    <path>/_snapshots/<number>-<generation>/     supersedes all batches below its number
    <path>/_snapshots/_head.json                 manifest of the latest snapshots
"""

import json
import re
import uuid
from collections import deque
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.types import DataType, StructType

from tonewatch.sources import files

_SCHEMA_FILE = "_schema.json"
_HEAD_FILE = "_head.json"
_HEAD_FOLDERS = 64
_ABSORBED_SUFFIX = " absorbed"
_FOLDER_NAME_PATTERN = re.compile(r"(?:batch=)?(\d+)-([\w.-]+)")


@dataclass(frozen=True, order=True)
class CommitFolder:
    """A committed batch or snapshot."""

    number: int
    name: str
    path: str


@dataclass(frozen=True)
class CompactionResult:
    """Row and file counts from a compaction."""

    rows: int
    files_before: int
    files_after: int


class BatchTable:
    """A Parquet table whose appends are idempotent by load ID.

    If ``schema`` is given, a missing table is created and an existing one is left unchanged.
    Otherwise the table must already exist.
    """

    def __init__(
        self, spark: SparkSession, path: str, schema: StructType | str | None = None
    ):
        self.spark = spark
        self.path = path.rstrip("/")
        self.schema = self._settle_schema(schema)
        self._own_folders = deque()

    def batches(self) -> list[CommitFolder]:
        """List the committed batches, oldest first."""
        return self._folders(self.path)

    def batch(self, load: str) -> CommitFolder | None:
        """Return a load's batch, or None if it was never committed or has been deleted."""
        batch_number = self._load_note(load).removesuffix(_ABSORBED_SUFFIX)
        if not batch_number:
            return None
        folder = _folder(self.path, f"batch={batch_number}-{load}")
        return folder if files.exists(self.spark, folder.path) else None

    def has_load(self, load: str) -> bool:
        """Return whether the load was ever committed, even if its rows were later deleted."""
        marker = self._load_note(load)
        return bool(marker) and (
            marker.endswith(_ABSORBED_SUFFIX) or self.batch(load) is not None
        )

    def append(self, df: DataFrame, load: str, in_order: bool = False) -> bool:
        """Append the rows unless this load is already committed. Return whether it was new.

        With ``in_order``, streaming readers receive the load's files in partition order.
        """
        if not re.fullmatch(r"[\w.-]+", load):
            raise ValueError(
                f"A load name has only letters, digits, '_', '.' and '-': {load!r}"
            )
        if self.has_load(load):
            return False
        staging_path = self._stage(self._conform(df))
        if in_order:
            files.set_sequential_mtimes(self.spark, staging_path)
        batch_number = f"{self.next_number():08d}"
        files.write_text(
            self.spark, f"{self.path}/_loads/{load}", batch_number, replace=True
        )
        self._commit(staging_path, self.path, f"batch={batch_number}-{load}")
        return True

    def replace(
        self, df: DataFrame, keep: int | None = None, **partition_by: Column
    ) -> None:
        """Replace the table's contents, partitioning by the given derived columns.

        With ``keep``, retain only that many of the latest directories written by this instance.
        """
        commit_number = self.next_number()
        df = self._conform(df)
        if partition_by:
            df = df.withColumns(partition_by).hint("rebalance", *partition_by)
        self._commit_snapshot(self._stage(df, list(partition_by)), commit_number)
        while keep and len(self._own_folders) > keep:
            files.remove(self.spark, self._own_folders.popleft())

    def compact(self, **partition_by: Column) -> CompactionResult:
        """Compact the table's files, partitioning by the given derived columns.

        The new files become visible only after their row count is validated. Adaptive query
        execution sizes the files and splits skewed partitions. The table's writer may append
        concurrently.
        """
        snapshot, delta_batches = self.current()
        source_df = self._rows(snapshot, delta_batches)
        rebalanced_df = source_df.withColumns(partition_by).hint(
            "rebalance", *partition_by
        )
        staging_path = self._stage(rebalanced_df, list(partition_by))
        compacted_df = self.spark.read.schema(self.schema).parquet(staging_path)
        expected_count = source_df.count()
        written_count = compacted_df.count()
        if written_count != expected_count:
            raise RuntimeError(
                f"Compacting {self.path} gave {written_count} rows, not {expected_count}"
            )
        result = CompactionResult(
            written_count, len(source_df.inputFiles()), len(compacted_df.inputFiles())
        )
        self._commit_snapshot(
            staging_path, _latest_commit_number(snapshot, delta_batches)
        )
        return result

    def rewrite(self, transform: Callable[[DataFrame], DataFrame]) -> None:
        """Rewrite the table by applying ``transform``. Concurrent appends are preserved."""
        snapshot, delta_batches = self.current()
        staging_path = self._stage(
            self._conform(transform(self._rows(snapshot, delta_batches)))
        )
        self._commit_snapshot(
            staging_path, _latest_commit_number(snapshot, delta_batches)
        )

    def read(self, partition_filter: Column | None = None) -> DataFrame:
        """Read the table's current rows.

        ``partition_filter`` prunes the partitions of a compacted table. It is only an
        optimisation: rows appended since the compaction are returned unfiltered.
        """
        return self._rows(*self.current(), partition_filter)

    def read_load(self, load: str) -> DataFrame:
        """Read the rows appended by one load."""
        return self.scan(list(filter(None, [self.batch(load)])))

    def stream(self, **options: str) -> DataFrame:
        """Stream the appended rows. Compaction does not re-emit them."""
        return files.stream_files(self.spark, self.path, self.schema.toDDL(), **options)

    def current(self) -> tuple[CommitFolder | None, list[CommitFolder]]:
        """Return the latest snapshot, if any, and the batches that follow it."""
        snapshot = max(self.newest(f"{self.path}/_snapshots"), default=None)
        min_batch_number = snapshot.number if snapshot else 0
        batches = self.newest()
        if batches and batches[0].number > min_batch_number:
            batches = self.batches()
        return snapshot, [
            batch for batch in batches if batch.number >= min_batch_number
        ]

    def newest(self, parent: str | None = None) -> list[CommitFolder]:
        """List the latest commits under ``parent`` (by default, the batches), oldest first."""
        parent = parent or self.path
        head_path = f"{parent}/{_HEAD_FILE}"
        if not files.exists(self.spark, head_path):
            return self._folders(parent)[-_HEAD_FOLDERS:]
        folders = [
            _folder(parent, name)
            for name in json.loads(files.read_text(self.spark, head_path))
        ]
        return folders if files.exists(self.spark, folders[-1].path) else folders[:-1]

    def superseded(self) -> list[str]:
        """List the directories that ``read`` no longer needs, for a retention policy to expire.

        Retain a batch for as long as a stream may still need to read it.
        """
        # List first, so that a concurrently appended batch is not mistaken for a superseded one.
        all_folders = self.batches() + self._snapshots()
        snapshot, delta_batches = self.current()
        active_folders = {snapshot, *delta_batches}
        return [folder.path for folder in all_folders if folder not in active_folders]

    def purge(self) -> list[str]:
        """Delete the superseded directories written by this instance.

        Return those of other writers, plus failed writes' staging paths, for their owner to delete.
        """
        remaining_paths = []
        staging_dir = f"{self.path}/_staging"
        owned_paths = set(self._own_folders)
        for path in self.superseded():
            if path in owned_paths:
                files.remove(self.spark, path)
            else:
                remaining_paths.append(path)
        return remaining_paths + [
            f"{staging_dir}/{name}"
            for name in files.list_names(self.spark, staging_dir)
        ]

    def next_number(self) -> int:
        snapshot = max(self.newest(f"{self.path}/_snapshots"), default=None)
        return max(
            _latest_commit_number(snapshot, []),
            _latest_commit_number(None, self.newest()),
        )

    def scan(self, folders: Sequence[CommitFolder]) -> DataFrame:
        """Read the rows in the given commit directories."""
        if not folders:
            null_columns = [
                lit(None).cast(field.dataType).alias(field.name)
                for field in self.schema
            ]
            return self.spark.range(0).select(*null_columns).limit(0)
        return self.spark.read.schema(self.schema).parquet(
            *[folder.path for folder in folders]
        )

    def _rows(
        self,
        snapshot: CommitFolder | None,
        delta_batches: list[CommitFolder],
        partition_filter: Column | None = None,
    ) -> DataFrame:
        appended_df = self.scan(delta_batches)
        if snapshot is None:
            return appended_df
        snapshot_df = self.scan([snapshot])
        if partition_filter is not None and len(snapshot_df.columns) > len(self.schema):
            snapshot_df = snapshot_df.filter(partition_filter)
        return snapshot_df.select(*self.schema.names).unionByName(appended_df)

    def _settle_schema(self, schema: StructType | str | None) -> StructType:
        schema_path = f"{self.path}/{_SCHEMA_FILE}"
        expected_schema = (
            DataType.fromDDL(schema) if isinstance(schema, str) else schema
        )
        if expected_schema is not None and not files.exists(self.spark, schema_path):
            files.write_text(
                self.spark, schema_path, expected_schema.toNullable().json()
            )
            return expected_schema.toNullable()
        stored_schema = StructType.fromJson(
            json.loads(files.read_text(self.spark, schema_path))
        )
        if (
            expected_schema is not None
            and expected_schema.simpleString() != stored_schema.simpleString()
        ):
            raise ValueError(
                f"{self.path} holds {stored_schema.toDDL()}, not {expected_schema.toDDL()}"
            )
        return stored_schema

    def _conform(self, df: DataFrame) -> DataFrame:
        return df.select(*self.schema.names).to(self.schema)

    def _stage(self, df: DataFrame, partition_by: Sequence[str] = ()) -> str:
        staging_path = f"{self.path}/_staging/{uuid.uuid4().hex}"
        self._write(df, staging_path, partition_by)
        return staging_path

    def _write(self, df: DataFrame, folder: str, partition_by: Sequence[str]) -> None:
        df.write.parquet(folder, partitionBy=list(partition_by) or None)

    def _load_note(self, load: str) -> str:
        marker_path = f"{self.path}/_loads/{load}"
        return (
            files.read_text(self.spark, marker_path)
            if files.exists(self.spark, marker_path)
            else ""
        )

    def _commit(self, staging_path: str, parent: str, name: str) -> None:
        """Write the manifest, then rename. Its last entry is valid only once that path exists."""
        folder_names = [
            folder.path.rpartition("/")[2] for folder in self.newest(parent)
        ]
        head_json = json.dumps([*folder_names, name][-_HEAD_FOLDERS:])
        files.write_text(self.spark, f"{parent}/{_HEAD_FILE}", head_json, replace=True)
        files.move_into_place(self.spark, staging_path, f"{parent}/{name}")
        self._own_folders.append(f"{parent}/{name}")

    def _commit_snapshot(self, staging_path: str, commit_number: int) -> None:
        # Superseded batches may be deleted, so their load markers must record that they committed.
        for batch in self.current()[1]:
            if batch.number < commit_number:
                marker_path = f"{self.path}/_loads/{batch.name}"
                files.write_text(
                    self.spark,
                    marker_path,
                    f"{batch.number:08d}{_ABSORBED_SUFFIX}",
                    replace=True,
                )
        snapshots_dir = f"{self.path}/_snapshots"
        generation = (
            max(
                (int(snapshot.name) for snapshot in self.newest(snapshots_dir)),
                default=0,
            )
            + 1
        )
        self._commit(
            staging_path, snapshots_dir, f"{commit_number:08d}-{generation:08d}"
        )

    def _snapshots(self) -> list[CommitFolder]:
        return self._folders(f"{self.path}/_snapshots")

    def _folders(self, parent: str) -> list[CommitFolder]:
        folder_names = filter(
            _FOLDER_NAME_PATTERN.fullmatch, files.list_names(self.spark, parent)
        )
        return sorted(_folder(parent, name) for name in folder_names)


def is_batch_table(spark: SparkSession, path: str) -> bool:
    return files.exists(spark, f"{path}/{_SCHEMA_FILE}")


def _folder(parent: str, name: str) -> CommitFolder:
    commit_number, suffix = _FOLDER_NAME_PATTERN.fullmatch(name).groups()
    return CommitFolder(int(commit_number), suffix, f"{parent}/{name}")


def _latest_commit_number(
    snapshot: CommitFolder | None, delta_batches: list[CommitFolder]
) -> int:
    if delta_batches:
        return delta_batches[-1].number + 1
    return snapshot.number if snapshot else 0
